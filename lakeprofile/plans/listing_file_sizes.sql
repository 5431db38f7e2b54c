-- Sizes of the data files of each (table, partition) of the warehouse listing, ascending.
WITH parsed AS (
  SELECT DISTINCT path, length,
    regexp_extract(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$', 2) || '.' ||
      regexp_extract(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$', 3) AS TableName,
    string_split(regexp_extract(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$', 4), '/') AS parts
  FROM file_listing
  WHERE regexp_matches(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$')
), files AS (
  SELECT TableName,
    array_to_string(list_filter(parts[1:len(parts) - 1], lambda p: contains(p, '=')), '/') AS partitionKey,
    length AS bytes
  FROM parsed
  WHERE len(list_filter(parts, lambda p: starts_with(p, '_') OR starts_with(p, '.'))) = 0
)
SELECT TableName, partitionKey, list(bytes::BIGINT ORDER BY bytes) AS FileSizes
FROM files
GROUP BY TableName, partitionKey

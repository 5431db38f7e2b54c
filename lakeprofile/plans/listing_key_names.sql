-- Distinct partition key names (text before the first '=' of each folder) per table of the listing.
WITH parts AS (
  SELECT TableName, unnest(string_split(partitionKey, '/')) AS folder
  FROM (
    SELECT DISTINCT TableName, partitionKey FROM (
      SELECT regexp_extract(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$', 2) || '.' ||
               regexp_extract(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$', 3) AS TableName,
             array_to_string(list_filter(parts[1:len(parts) - 1], lambda p: contains(p, '=')), '/') AS partitionKey
      FROM (
        SELECT path, string_split(regexp_extract(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$', 4), '/') AS parts
        FROM file_listing WHERE regexp_matches(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$')
      ) AS listed
      WHERE len(list_filter(parts, lambda p: starts_with(p, '_') OR starts_with(p, '.'))) = 0
    ) AS files
  ) AS partitions
)
SELECT DISTINCT TableName, split_part(folder, '=', 1) AS KeyName
FROM parts
WHERE split_part(folder, '=', 1) <> ''

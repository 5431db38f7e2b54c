-- Per table of the listing: Over-Partitioned when more than two partitions hold
-- under 500 bytes, with advice naming the keys of the first partition in key order.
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
), partitions AS (
  SELECT TableName, partitionKey, sum(bytes) AS bytes FROM files GROUP BY TableName, partitionKey
), tables AS (
  SELECT TableName, min(partitionKey) AS firstKey, count(*) FILTER (WHERE bytes < 500) AS small
  FROM partitions GROUP BY TableName
)
SELECT TableName,
  CASE WHEN small > 2 THEN 'Over-Partitioned' ELSE 'Normal' END AS Status,
  CASE WHEN small > 2 THEN
    'Too many small partitions: filter or coarsen the partition key (' ||
    array_to_string(list_filter(list_transform(string_split(firstKey, '/'), lambda p: split_part(p, '=', 1)),
                                lambda k: k <> ''), ', ') ||
    ') so each partition holds more data'
  ELSE '' END AS PartitionRecommendation
FROM tables

-- Partitions of the warehouse listing holding a data file under 500 bytes.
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
), small AS (
  SELECT TableName, partitionKey, count(*) FILTER (WHERE bytes < 500)::BIGINT AS SmallFiles
  FROM files GROUP BY TableName, partitionKey
)
SELECT TableName, partitionKey, SmallFiles,
  'Partition ' || CASE WHEN partitionKey = '' THEN '(unpartitioned)' ELSE partitionKey END || ' of ' || TableName
    || ' holds ' || CAST(SmallFiles AS VARCHAR)
    || ' file(s) under 500 bytes: repartition it to compact them into fewer, larger files' AS Advice
FROM small
WHERE SmallFiles > 0

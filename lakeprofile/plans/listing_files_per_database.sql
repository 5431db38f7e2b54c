-- Data files of the warehouse listing per database folder.
WITH parsed AS (
  SELECT DISTINCT path,
    regexp_extract(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$', 2) AS databaseName,
    string_split(regexp_extract(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$', 4), '/') AS parts
  FROM file_listing
  WHERE regexp_matches(path, '^(.*?)/([^/]+)\.db/([^/]+)/(.+)$')
)
SELECT databaseName, count(*)::BIGINT AS FilesNB
FROM parsed
WHERE len(list_filter(parts, lambda p: starts_with(p, '_') OR starts_with(p, '.'))) = 0
GROUP BY databaseName

-- Keyless records page:total of the hop totals.
WITH f AS (SELECT string_split(decode(value), chr(9)) AS p FROM topic_records WHERE topic = 'page-hops'),
t AS (
  SELECT p[2] AS curr, sum(TRY_CAST(p[4] AS BIGINT))::BIGINT AS total
  FROM f
  WHERE len(p) = 4 AND regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
  GROUP BY p[2]
)
SELECT CAST(NULL AS VARCHAR) AS key, coalesce(curr, 'null') || ':' || coalesce(CAST(total AS VARCHAR), 'null') AS value FROM t

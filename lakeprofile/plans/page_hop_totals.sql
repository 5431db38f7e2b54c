-- Hop totals per destination page over the page-hop records.
WITH f AS (SELECT string_split(decode(value), chr(9)) AS p FROM topic_records WHERE topic = 'page-hops')
SELECT p[2] AS curr, sum(TRY_CAST(p[4] AS BIGINT))::BIGINT AS total
FROM f
WHERE len(p) = 4 AND regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
GROUP BY p[2]

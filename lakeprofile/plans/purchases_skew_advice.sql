-- Stable unless a partition exceeds the one before it by 1,000,000 bytes or more.
WITH sized AS (
  SELECT
    CASE WHEN regexp_full_match(trim(customerId, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
         THEN CAST(right(trim(customerId, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 3) AS INTEGER) % 8 ELSE 0 END AS pid,
    strlen(concat_ws(',', coalesce("timestamp", 'null'), coalesce(transactionId, 'null'),
      coalesce(customerId, 'null'), coalesce(itemId, 'null'), coalesce(amountPaid, 'null'))) AS b
  FROM purchases
), parts AS (
  SELECT ids.range AS pid, coalesce(sum(b), 0) AS bytes
  FROM range(8) AS ids LEFT JOIN sized ON sized.pid = ids.range
  GROUP BY ids.range
), steps AS (SELECT bytes - lag(bytes) OVER (ORDER BY pid) AS g FROM parts)
SELECT coalesce(max(g), 0) < 1000000 AS Stable,
  CASE WHEN coalesce(max(g), 0) < 1000000 THEN 'stable'
       ELSE 'Partition sizes grow by 1000000 bytes or more from one partition to the next: add cores or repartition to even them out' END
    AS Recommendation
FROM steps

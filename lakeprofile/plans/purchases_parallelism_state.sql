-- Sales rows placed in 8 partitions by customer number, judged against 4 cores.
WITH detail AS (
WITH sized AS (
  SELECT
    CASE WHEN regexp_full_match(trim(customerId, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
         THEN CAST(right(trim(customerId, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 3) AS INTEGER) % 8 ELSE 0 END AS pid,
    strlen(concat_ws(',', coalesce("timestamp", 'null'), coalesce(transactionId, 'null'),
      coalesce(customerId, 'null'), coalesce(itemId, 'null'), coalesce(amountPaid, 'null'))) AS b
  FROM purchases
), ids AS (SELECT range::INTEGER AS pid FROM range(8))
SELECT ids.pid, count(b)::BIGINT AS rows, coalesce(sum(b), 0)::BIGINT AS bytes,
  min(b)::BIGINT AS minRecord, max(b)::BIGINT AS maxRecord,
  CASE WHEN count(b) > 0 THEN (sum(b) // count(b))::BIGINT END AS avgRecord
FROM ids LEFT JOIN sized USING (pid)
GROUP BY ids.pid
), counted AS (SELECT count(*)::BIGINT AS p FROM detail)
SELECT p AS PartitionsNumber, 4::BIGINT AS Cores,
  CASE WHEN 4 < p THEN 'Slow Processing Speed' WHEN 4 > p THEN 'Wasteful Resources' ELSE 'Normal' END AS STATE,
  CASE WHEN 4 < p THEN 'Partitions outnumber the 4 cores, so tasks queue for them: add cores or use fewer partitions'
       WHEN 4 > p THEN 'Only ' || p || ' partitions for the cores, so some cores stay idle: repartition to at least the core count'
       ELSE '' END AS PartStateRecommendation
FROM counted

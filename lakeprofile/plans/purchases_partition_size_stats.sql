-- Sales rows placed in 8 partitions by customer number: partition count, largest,
-- smallest and truncated mean partition size, and the mean times the count.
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
)
SELECT count(*)::BIGINT AS PartitionsNumber, max(bytes)::BIGINT AS MaxPartitionsSize,
  min(bytes)::BIGINT AS MinPartitionsSize, (sum(bytes) // count(*))::BIGINT AS AvgPartitionsSize,
  ((sum(bytes) // count(*)) * count(*))::DOUBLE AS EstimatedTotalSize
FROM detail

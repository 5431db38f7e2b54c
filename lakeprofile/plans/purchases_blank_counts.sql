-- Per sales column: rows, and non-null values made only of U+0000..U+0020.
SELECT ColumnName, count(*)::BIGINT AS RecordCount,
       count(*) FILTER (WHERE regexp_full_match(v, '[\x00-\x20]*'))::BIGINT AS BlankValues
FROM (
  SELECT 'timestamp' AS ColumnName, "timestamp" AS v FROM purchases
  UNION ALL SELECT 'transactionId', transactionId FROM purchases
  UNION ALL SELECT 'customerId', customerId FROM purchases
  UNION ALL SELECT 'itemId', itemId FROM purchases
  UNION ALL SELECT 'amountPaid', amountPaid FROM purchases
) AS cells
GROUP BY ColumnName

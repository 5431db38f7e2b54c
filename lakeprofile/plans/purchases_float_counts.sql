-- Per sales column: rows, and values whose trimmed text reads as a float.
SELECT ColumnName, count(*)::BIGINT AS RecordCount,
       count(*) FILTER (WHERE regexp_full_match(v,
         '[\x00-\x20]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[\x00-\x20]*'))::BIGINT
         AS FloatValues
FROM (
  SELECT 'timestamp' AS ColumnName, "timestamp" AS v FROM purchases
  UNION ALL SELECT 'transactionId', transactionId FROM purchases
  UNION ALL SELECT 'customerId', customerId FROM purchases
  UNION ALL SELECT 'itemId', itemId FROM purchases
  UNION ALL SELECT 'amountPaid', amountPaid FROM purchases
) AS cells
GROUP BY ColumnName

-- One quality row per table: rows, missing cells (null, '' in text, NaN in
-- floats), duplicated rows (rows minus distinct rows), percentages rounded
-- half-up to two decimals with exact integer arithmetic.
WITH counts AS (
  SELECT 'purchases' AS FileName, 5 AS ncols,
    (SELECT count(*) FROM purchases) AS n,
    (SELECT sum((("timestamp" IS NULL OR "timestamp" = '')::INT) + ((transactionId IS NULL OR transactionId = '')::INT)
              + ((customerId IS NULL OR customerId = '')::INT) + ((itemId IS NULL OR itemId = '')::INT)
              + ((amountPaid IS NULL OR amountPaid = '')::INT)) FROM purchases) AS missing,
    (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS dup
  UNION ALL
  SELECT 'shoppers', 9,
    (SELECT count(*) FROM shoppers),
    (SELECT sum((shopper_id IS NULL)::INT + (CustomerName IS NULL OR CustomerName = '')::INT + (age IS NULL)::INT
              + (hair_color IS NULL OR hair_color = '')::INT + (city IS NULL OR city = '')::INT
              + (balance IS NULL OR isnan(balance))::INT + (signup_ts IS NULL)::INT + (tags IS NULL)::INT
              + (address IS NULL)::INT) FROM shoppers),
    (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers))
  UNION ALL
  SELECT 'audit_history', 14,
    (SELECT count(*) FROM audit_history),
    (SELECT sum((TableName IS NULL OR TableName = '')::INT + (PartitionsTotalSize IS NULL)::INT
              + (PartitionNumber IS NULL)::INT + (PartitionsSize IS NULL OR PartitionsSize = '')::INT
              + (PartitionsKey IS NULL OR PartitionsKey = '')::INT + (MaxPartitionSize IS NULL)::INT
              + (MinPartitionSize IS NULL)::INT + (AvgPartitionSize IS NULL)::INT
              + (FilesNumberPerPartition IS NULL OR FilesNumberPerPartition = '')::INT
              + (FilesSizePerPartition IS NULL OR FilesSizePerPartition = '')::INT
              + (PartitionRecommendation IS NULL OR PartitionRecommendation = '')::INT
              + (KeyChoiceRecommendation IS NULL OR KeyChoiceRecommendation = '')::INT
              + (Status IS NULL OR Status = '')::INT + ("Date" IS NULL OR "Date" = '')::INT) FROM audit_history),
    (SELECT count(*) FROM audit_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_history))
  UNION ALL
  SELECT 'file_listing', 3,
    (SELECT count(*) FROM file_listing),
    (SELECT sum((path IS NULL OR path = '')::INT + (modificationTime IS NULL)::INT + (length IS NULL)::INT)
       FROM file_listing),
    (SELECT count(*) FROM file_listing) - (SELECT count(*) FROM (SELECT DISTINCT * FROM file_listing))
), pct AS (
  SELECT FileName, n, coalesce(missing, 0) AS missing, dup,
    (2 * coalesce(missing, 0) * 10000 + n * ncols) // NULLIF(2 * n * ncols, 0) AS mh,
    (2 * dup * 10000 + n) // NULLIF(2 * n, 0) AS dh
  FROM counts
)
SELECT FileName, n::BIGINT AS "count", missing::BIGINT AS MissingValuesNumber,
  CAST(mh // 100 AS VARCHAR) || '.' || lpad(CAST(mh % 100 AS VARCHAR), 2, '0') || ' %' AS missingValuesPercent,
  dup::BIGINT AS replicationValuesNb,
  CAST(dh // 100 AS VARCHAR) || '.' || lpad(CAST(dh % 100 AS VARCHAR), 2, '0') || ' %' AS replicationValuesPercent
FROM pct

-- Count, mean, sample stddev, min and max of each column of the sales rows and the
-- audit history.  Text counts as a number when it is a trimmed decimal or
-- scientific literal, NaN or Infinity; min and max follow the column's own order.
SELECT 'timestamp' AS ColumnName, count("timestamp")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("timestamp", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("timestamp", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("timestamp", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("timestamp", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("timestamp", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("timestamp", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("timestamp", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("timestamp", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("timestamp", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("timestamp", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("timestamp") AS VARCHAR) AS "min", CAST(max("timestamp") AS VARCHAR) AS "max", 'purchases' AS SrcName FROM purchases
UNION ALL
SELECT 'transactionId' AS ColumnName, count("transactionId")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("transactionId", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("transactionId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("transactionId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("transactionId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("transactionId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("transactionId", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("transactionId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("transactionId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("transactionId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("transactionId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("transactionId") AS VARCHAR) AS "min", CAST(max("transactionId") AS VARCHAR) AS "max", 'purchases' AS SrcName FROM purchases
UNION ALL
SELECT 'customerId' AS ColumnName, count("customerId")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("customerId", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("customerId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("customerId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("customerId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("customerId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("customerId", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("customerId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("customerId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("customerId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("customerId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("customerId") AS VARCHAR) AS "min", CAST(max("customerId") AS VARCHAR) AS "max", 'purchases' AS SrcName FROM purchases
UNION ALL
SELECT 'itemId' AS ColumnName, count("itemId")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("itemId", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("itemId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("itemId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("itemId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("itemId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("itemId", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("itemId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("itemId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("itemId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("itemId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("itemId") AS VARCHAR) AS "min", CAST(max("itemId") AS VARCHAR) AS "max", 'purchases' AS SrcName FROM purchases
UNION ALL
SELECT 'amountPaid' AS ColumnName, count("amountPaid")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("amountPaid", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("amountPaid", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("amountPaid", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("amountPaid", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("amountPaid", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("amountPaid", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("amountPaid", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("amountPaid", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("amountPaid", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("amountPaid", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("amountPaid") AS VARCHAR) AS "min", CAST(max("amountPaid") AS VARCHAR) AS "max", 'purchases' AS SrcName FROM purchases
UNION ALL
SELECT 'TableName' AS ColumnName, count("TableName")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("TableName", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("TableName", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("TableName", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("TableName", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("TableName", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("TableName", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("TableName", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("TableName", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("TableName", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("TableName", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("TableName") AS VARCHAR) AS "min", CAST(max("TableName") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'PartitionsTotalSize' AS ColumnName, count("PartitionsTotalSize")::BIGINT AS "count", avg(CAST("PartitionsTotalSize" AS DOUBLE)) AS mean, stddev_samp(CAST("PartitionsTotalSize" AS DOUBLE)) AS stddev, CAST(min("PartitionsTotalSize") AS VARCHAR) AS "min", CAST(max("PartitionsTotalSize") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'PartitionNumber' AS ColumnName, count("PartitionNumber")::BIGINT AS "count", avg(CAST("PartitionNumber" AS DOUBLE)) AS mean, stddev_samp(CAST("PartitionNumber" AS DOUBLE)) AS stddev, CAST(min("PartitionNumber") AS VARCHAR) AS "min", CAST(max("PartitionNumber") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'PartitionsSize' AS ColumnName, count("PartitionsSize")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("PartitionsSize", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("PartitionsSize", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("PartitionsSize", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("PartitionsSize", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("PartitionsSize", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("PartitionsSize", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("PartitionsSize", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("PartitionsSize", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("PartitionsSize", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("PartitionsSize", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("PartitionsSize") AS VARCHAR) AS "min", CAST(max("PartitionsSize") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'PartitionsKey' AS ColumnName, count("PartitionsKey")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("PartitionsKey", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("PartitionsKey", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("PartitionsKey", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("PartitionsKey", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("PartitionsKey", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("PartitionsKey", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("PartitionsKey", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("PartitionsKey", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("PartitionsKey", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("PartitionsKey", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("PartitionsKey") AS VARCHAR) AS "min", CAST(max("PartitionsKey") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'MaxPartitionSize' AS ColumnName, count("MaxPartitionSize")::BIGINT AS "count", avg(CAST("MaxPartitionSize" AS DOUBLE)) AS mean, stddev_samp(CAST("MaxPartitionSize" AS DOUBLE)) AS stddev, CAST(min("MaxPartitionSize") AS VARCHAR) AS "min", CAST(max("MaxPartitionSize") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'MinPartitionSize' AS ColumnName, count("MinPartitionSize")::BIGINT AS "count", avg(CAST("MinPartitionSize" AS DOUBLE)) AS mean, stddev_samp(CAST("MinPartitionSize" AS DOUBLE)) AS stddev, CAST(min("MinPartitionSize") AS VARCHAR) AS "min", CAST(max("MinPartitionSize") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'AvgPartitionSize' AS ColumnName, count("AvgPartitionSize")::BIGINT AS "count", avg(CAST("AvgPartitionSize" AS DOUBLE)) AS mean, stddev_samp(CAST("AvgPartitionSize" AS DOUBLE)) AS stddev, CAST(min("AvgPartitionSize") AS VARCHAR) AS "min", CAST(max("AvgPartitionSize") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'FilesNumberPerPartition' AS ColumnName, count("FilesNumberPerPartition")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("FilesNumberPerPartition", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("FilesNumberPerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("FilesNumberPerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("FilesNumberPerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("FilesNumberPerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("FilesNumberPerPartition", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("FilesNumberPerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("FilesNumberPerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("FilesNumberPerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("FilesNumberPerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("FilesNumberPerPartition") AS VARCHAR) AS "min", CAST(max("FilesNumberPerPartition") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'FilesSizePerPartition' AS ColumnName, count("FilesSizePerPartition")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("FilesSizePerPartition", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("FilesSizePerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("FilesSizePerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("FilesSizePerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("FilesSizePerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("FilesSizePerPartition", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("FilesSizePerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("FilesSizePerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("FilesSizePerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("FilesSizePerPartition", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("FilesSizePerPartition") AS VARCHAR) AS "min", CAST(max("FilesSizePerPartition") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'PartitionRecommendation' AS ColumnName, count("PartitionRecommendation")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("PartitionRecommendation", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("PartitionRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("PartitionRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("PartitionRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("PartitionRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("PartitionRecommendation", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("PartitionRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("PartitionRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("PartitionRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("PartitionRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("PartitionRecommendation") AS VARCHAR) AS "min", CAST(max("PartitionRecommendation") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'KeyChoiceRecommendation' AS ColumnName, count("KeyChoiceRecommendation")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("KeyChoiceRecommendation", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("KeyChoiceRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("KeyChoiceRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("KeyChoiceRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("KeyChoiceRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("KeyChoiceRecommendation", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("KeyChoiceRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("KeyChoiceRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("KeyChoiceRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("KeyChoiceRecommendation", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("KeyChoiceRecommendation") AS VARCHAR) AS "min", CAST(max("KeyChoiceRecommendation") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'Status' AS ColumnName, count("Status")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("Status", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("Status", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("Status", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("Status", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("Status", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("Status", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("Status", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("Status", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("Status", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("Status", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("Status") AS VARCHAR) AS "min", CAST(max("Status") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history
UNION ALL
SELECT 'Date' AS ColumnName, count("Date")::BIGINT AS "count", avg(CASE WHEN regexp_full_match("Date", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("Date", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("Date", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("Date", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("Date", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS mean, stddev_samp(CASE WHEN regexp_full_match("Date", '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\s*') THEN CASE WHEN replace(replace(lower(trim("Date", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'nan' THEN CAST('NaN' AS DOUBLE) WHEN replace(replace(lower(trim("Date", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '+', ''), '-', '') = 'infinity' THEN CASE WHEN starts_with(lower(trim("Date", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END ELSE TRY_CAST(lower(trim("Date", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS DOUBLE) END END) AS stddev, CAST(min("Date") AS VARCHAR) AS "min", CAST(max("Date") AS VARCHAR) AS "max", 'audit_history' AS SrcName FROM audit_history

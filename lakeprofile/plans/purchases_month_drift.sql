WITH dated AS (
    SELECT *, coalesce(
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ') END,
        CASE WHEN regexp_full_match("timestamp", '\d\d/\d\d/\d{4} \d\d:\d\d') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M') END) AS moment
    FROM purchases
), cells AS (
    SELECT moment, unnest(['transactionId', 'customerId', 'itemId', 'amountPaid']) AS ColumnName, unnest([transactionId, customerId, itemId, amountPaid]) AS value
    FROM dated
), profile AS (
    SELECT coalesce(strftime(moment, '%Y-%m'), 'unknown') AS month, date_trunc('month', any_value(moment)) AS first_day, ColumnName, count(*) AS RecordCount,
        count(*) FILTER (value IS NULL OR value = '') AS MissingNb, count(DISTINCT value) + bool_or(value IS NULL)::INT AS UniqueValues
    FROM cells GROUP BY 1, ColumnName
)
SELECT p.month, p.ColumnName, p.RecordCount, p.MissingNb, p.UniqueValues, p.MissingNb / p.RecordCount * 100 AS PercentMissing,
    q.MissingNb / q.RecordCount * 100 AS PreviousPercentMissing,
    10 * abs(p.MissingNb::HUGEINT * q.RecordCount - q.MissingNb::HUGEINT * p.RecordCount) > q.MissingNb::HUGEINT * p.RecordCount AS Drifted
FROM profile p LEFT JOIN profile q ON q.ColumnName = p.ColumnName AND q.first_day = p.first_day - INTERVAL 1 MONTH

-- The sales rows with their day: the first ten characters of the timestamp text
-- (an empty day reads back as null from its partition folder).
SELECT "timestamp", transactionId, customerId, itemId, amountPaid, CAST(coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ'),
       try_strptime("timestamp", '%d/%m/%Y %H:%M')) AS DATE) AS saleDay
FROM purchases

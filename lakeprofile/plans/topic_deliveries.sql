SELECT topic, "partition", count(*) AS DeliveriesNb, count(DISTINCT "offset") AS RecordsNb, count(*) - count(DISTINCT "offset") AS RepeatedNb,
    min("offset") AS FirstOffset, max("offset") AS LastOffset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS MissingOffsetsNb,
    count(DISTINCT "offset") FILTER (value IS NULL OR octet_length(value) = 0) AS EmptyNb, min("timestamp") AS FirstTimestamp, max("timestamp") AS LastTimestamp
FROM topic_records GROUP BY topic, "partition"

-- Every broker record with key and value as UTF-8 text and its broker time.
SELECT decode(key) AS key, decode(value) AS value, "timestamp" FROM topic_records

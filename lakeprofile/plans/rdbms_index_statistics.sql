-- Indexed columns of the non-system tables.
SELECT TABLE_SCHEMA AS databaseName, TABLE_NAME, COLUMN_NAME, NON_UNIQUE, INDEX_NAME, SEQ_IN_INDEX AS sequenceIndex,
  "COLLATION", CARDINALITY, SUB_PART, PACKED, NULLABLE, INDEX_TYPE
FROM is_statistics WHERE TABLE_SCHEMA NOT IN ('information_schema', 'mysql', 'performance_schema', 'sys')

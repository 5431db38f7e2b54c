-- Storage profile of each user table.
SELECT TABLE_SCHEMA AS databaseName, TABLE_NAME AS tableName, ROW_FORMAT AS rowFormat, TABLE_ROWS AS rowsNumber,
  AVG_ROW_LENGTH, MAX_DATA_LENGTH, INDEX_LENGTH, DATA_FREE, TABLE_COLLATION AS collationType, CHECKSUM, MAX_INDEX_LENGTH
FROM is_tables WHERE TABLE_SCHEMA NOT IN ('information_schema', 'mysql', 'performance_schema', 'sys', 'phpmyadmin')

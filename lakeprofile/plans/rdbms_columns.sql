-- Column dictionary of the user tables.
SELECT TABLE_SCHEMA AS databaseName, TABLE_NAME AS tableName, COLUMN_NAME AS columnName,
  ORDINAL_POSITION AS ordinalPosition, COLUMN_DEFAULT AS defaultColumn, IS_NULLABLE AS nullable,
  DATA_TYPE AS dataType, CHARACTER_MAXIMUM_LENGTH AS maxLength, COLUMN_TYPE AS columnType,
  COLUMN_KEY AS columnKey, COLUMN_COMMENT AS comment, IS_GENERATED AS AutoGenerated
FROM is_columns WHERE TABLE_SCHEMA NOT IN ('information_schema', 'mysql', 'performance_schema', 'sys', 'phpmyadmin')

-- User-table constraints left-joined to their key columns, each row once.
SELECT DISTINCT tc.CONSTRAINT_SCHEMA AS constrainDB, tc.CONSTRAINT_NAME AS constraintName,
  tc.TABLE_SCHEMA AS databaseName, tc.TABLE_NAME AS tableName, tc.CONSTRAINT_TYPE AS constraintType,
  k.COLUMN_NAME AS columnName, k.ORDINAL_POSITION AS ordinalPosition
FROM is_constraints AS tc
LEFT JOIN is_key_usage AS k
  ON tc.TABLE_SCHEMA = k.TABLE_SCHEMA AND tc.TABLE_NAME = k.TABLE_NAME AND tc.CONSTRAINT_NAME = k.CONSTRAINT_NAME
WHERE tc.TABLE_SCHEMA NOT IN ('information_schema', 'mysql', 'performance_schema', 'sys', 'phpmyadmin')

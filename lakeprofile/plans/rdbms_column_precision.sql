-- Precision profile of every column, system schemas included.
SELECT TABLE_SCHEMA AS databaseName, TABLE_NAME AS tableName, COLUMN_NAME AS columnName,
  ORDINAL_POSITION AS ordinalPosition, CHARACTER_OCTET_LENGTH AS characterLength, NUMERIC_PRECISION AS numericPrecision,
  NUMERIC_SCALE AS numericScale, DATETIME_PRECISION AS datetimePrecision, CHARACTER_SET_NAME AS characterType,
  COLLATION_NAME AS collactionType, CHARACTER_MAXIMUM_LENGTH AS maxLength
FROM is_columns

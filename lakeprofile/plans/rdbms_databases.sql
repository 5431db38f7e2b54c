-- User databases of the server with catalog and default character set.
SELECT CATALOG_NAME AS catalogName, SCHEMA_NAME AS databaseName, DEFAULT_CHARACTER_SET_NAME AS caracterStyle
FROM is_schemata WHERE SCHEMA_NAME NOT IN ('information_schema', 'mysql', 'performance_schema', 'sys', 'phpmyadmin')

-- Every user table and view with all TABLES attributes.
SELECT * FROM is_tables WHERE TABLE_SCHEMA NOT IN ('information_schema', 'mysql', 'performance_schema', 'sys', 'phpmyadmin')

-- Tables of the database named Archive 2019.
SELECT * FROM is_tables WHERE TABLE_SCHEMA = 'Archive 2019' AND TABLE_SCHEMA NOT IN ('information_schema', 'mysql', 'performance_schema', 'sys', 'phpmyadmin')

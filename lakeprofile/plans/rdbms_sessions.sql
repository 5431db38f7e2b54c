-- Threads working in a user database.
SELECT * FROM is_processlist WHERE DB NOT IN ('information_schema', 'mysql', 'performance_schema', 'sys')

-- Tablespace data files outside the system databases: extents, growth and status.
SELECT
    FILE_ID, FILE_NAME, FILE_TYPE, TABLESPACE_NAME, TABLE_SCHEMA, TABLE_NAME, ENGINE,
    FREE_EXTENTS, TOTAL_EXTENTS, EXTENT_SIZE, INITIAL_SIZE, MAXIMUM_SIZE, AUTOEXTEND_SIZE,
    DATA_FREE, STATUS, EXTRA, CREATION_TIME, LAST_UPDATE_TIME, CHECKSUM, CREATE_TIME,
    UPDATE_TIME, CHECK_TIME, MAX_DATA_LENGTH, INDEX_LENGTH, DATA_LENGTH
FROM is_files
WHERE TABLE_SCHEMA NOT IN ('information_schema', 'mysql', 'performance_schema', 'sys')

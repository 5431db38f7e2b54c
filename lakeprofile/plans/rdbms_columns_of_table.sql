-- Columns of table warehouse_ops.shift_000000.
SELECT * FROM is_columns WHERE TABLE_SCHEMA = 'warehouse_ops' AND TABLE_NAME = 'shift_000000'

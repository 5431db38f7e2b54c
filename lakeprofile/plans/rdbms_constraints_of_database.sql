-- Constraints of the database named ledger.
SELECT * FROM is_constraints WHERE TABLE_SCHEMA = 'ledger'

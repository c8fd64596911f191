SELECT DISTINCT * EXCLUDE (load_date) FROM ledger_operations

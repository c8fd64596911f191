-- uses: exported_operations as ledger_operations, exported_accounts as bank_accounts, exported_clients as bank_clients
-- uses: dq_table_report
FROM dq_table_report

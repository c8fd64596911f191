SELECT link_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'debit_account' AS link_name, account_db AS missing_id
    FROM ledger_operations ANTI JOIN bank_accounts ON account_id = account_db
    UNION ALL
    SELECT 'credit_account', account_cr FROM ledger_operations ANTI JOIN bank_accounts ON account_id = account_cr
    UNION ALL
    SELECT 'account_owner', client_id FROM bank_accounts ANTI JOIN bank_clients USING (client_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL

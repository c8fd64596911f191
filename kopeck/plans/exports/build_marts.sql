-- uses: exported_operations as ledger_operations, exported_rates as currency_rates
-- uses: exported_accounts as bank_accounts, exported_clients as bank_clients
-- uses: exact_payments_mart, exact_account_mart, exact_client_mart
SELECT mart, CutoffDt, count(*) AS row_count, sum(COLUMNS('Amt'))::DOUBLE
FROM (
    SELECT 'corporate_payments' AS mart, * FROM exact_payments_mart
    UNION ALL BY NAME
    SELECT 'corporate_account' AS mart, * FROM exact_account_mart
    UNION ALL BY NAME
    SELECT 'corporate_info' AS mart, * FROM exact_client_mart
)
GROUP BY mart, CutoffDt

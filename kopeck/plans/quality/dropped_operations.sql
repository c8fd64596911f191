-- uses: operations_clean, latest_rate
WITH sided AS (
    SELECT 'debit' AS side, account_db AS account, * FROM operations_clean
    UNION ALL
    SELECT 'credit', account_cr, * FROM operations_clean
),
judged AS (
    SELECT *,
           CASE WHEN date_op IS NULL THEN 'no_date'
                WHEN rate_date IS NULL THEN 'no_rate'
                WHEN date_op < rate_date THEN 'before_newest_rate'
                WHEN NOT EXISTS (FROM bank_accounts WHERE account_id = account) THEN 'no_account'
                WHEN NOT EXISTS (FROM bank_accounts JOIN bank_clients USING (client_id) WHERE account_id = account)
                    THEN 'no_client'
                WHEN amount IS NULL OR rate IS NULL THEN 'no_value'
                ELSE 'kept' END AS outcome
    FROM sided
    LEFT JOIN (SELECT currency, rate_date, max(rate) AS rate FROM latest_rate GROUP BY ALL) USING (currency)
)
SELECT side, currency, outcome, count(*) AS op_count, sum(amount)::DOUBLE AS amount_total FROM judged GROUP BY ALL

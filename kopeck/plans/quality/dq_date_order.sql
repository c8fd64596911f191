WITH dates AS (
    SELECT account_id, min(date_open) AS date_open, min(register_date) AS register_date
    FROM bank_accounts LEFT JOIN bank_clients USING (client_id)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
),
uses AS (SELECT unnest(list_distinct([account_db, account_cr])) AS used, date_op FROM ledger_operations)
SELECT account_id, date_open, register_date, count(used) AS early_ops, min(date_op) AS first_early_date
FROM dates LEFT JOIN uses ON used = account_id AND date_op < date_open
GROUP BY ALL
HAVING early_ops > 0 OR date_open < register_date

-- uses: account_directory
WITH last_uses AS (
    SELECT account_id, max(date_op) AS last_op_date
    FROM (SELECT unnest([account_db, account_cr]) AS account_id, date_op FROM ledger_operations)
    WHERE date_op <= DATE '2024-03-31'
    GROUP BY ALL
)
SELECT account_id, client_id, date_open, last_op_date,
       (DATE '2024-03-31' - greatest(last_op_date, date_open))::INT AS idle_days
FROM account_directory LEFT JOIN last_uses USING (account_id)
WHERE idle_days IS NULL OR idle_days >= 60

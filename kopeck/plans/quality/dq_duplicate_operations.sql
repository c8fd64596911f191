SELECT * EXCLUDE (load_date), count(*) AS copies, min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM ledger_operations
GROUP BY ALL
HAVING copies > 1

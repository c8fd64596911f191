-- uses: operations_clean
SELECT 'duplicate_clients' AS check_name, count(*) AS n
FROM (SELECT client_id FROM bank_clients GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_accounts', count(*)
FROM (SELECT account_id FROM bank_accounts GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'incomplete_operations', count(*)
FROM operations_clean
WHERE account_db IS NULL OR account_cr IS NULL OR date_op IS NULL
   OR amount IS NULL OR currency IS NULL OR comment_text IS NULL
UNION ALL
SELECT 'zero_operations', count(*) FROM operations_clean WHERE amount = 0
UNION ALL
SELECT 'incomplete_clients', count(*)
FROM bank_clients
WHERE client_id IS NULL OR client_name IS NULL OR client_type IS NULL OR legal_form IS NULL OR register_date IS NULL

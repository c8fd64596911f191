SELECT 'bank_clients' AS table_name, client_id AS key_value, count(*) AS row_count, count(DISTINCT c) AS variant_count
FROM bank_clients c
GROUP BY client_id
HAVING count(*) > 1
UNION ALL
SELECT 'bank_accounts', account_id, count(*), count(DISTINCT a)
FROM bank_accounts a
GROUP BY account_id
HAVING count(*) > 1

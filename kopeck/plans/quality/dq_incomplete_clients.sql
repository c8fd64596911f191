SELECT *,
       concat_ws(',',
           CASE WHEN client_id IS NULL THEN 'client_id' END,
           CASE WHEN client_name IS NULL THEN 'client_name' END,
           CASE WHEN client_type IS NULL THEN 'client_type' END,
           CASE WHEN legal_form IS NULL THEN 'legal_form' END,
           CASE WHEN register_date IS NULL THEN 'register_date' END) AS missing_columns,
       (SELECT count(DISTINCT account_id) FROM bank_accounts a WHERE a.client_id = c.client_id) AS account_count
FROM bank_clients c
WHERE missing_columns <> ''

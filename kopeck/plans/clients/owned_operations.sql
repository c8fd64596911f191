-- uses: operations_rub, account_directory
SELECT o.*, payer.client_id AS payer_id, payee.client_id AS payee_id
FROM operations_rub o
LEFT JOIN account_directory payer ON payer.account_id = account_db
LEFT JOIN account_directory payee ON payee.account_id = account_cr

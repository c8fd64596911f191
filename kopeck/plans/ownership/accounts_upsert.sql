-- uses: account_directory
SELECT account_id, account_num, client_id, date_open, update_id AS last_update_id
FROM account_updates
QUALIFY 1 = row_number() OVER (PARTITION BY account_id ORDER BY change_date DESC, update_id DESC) AND NOT is_deleted
UNION ALL
SELECT account_id, account_num, client_id, date_open, NULL
FROM account_directory ANTI JOIN account_updates USING (account_id)

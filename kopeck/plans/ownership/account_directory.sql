SELECT account_id, account_num, date_open, client_id, client_name, client_type, legal_form, register_date
FROM (
    FROM bank_accounts
    WHERE account_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY account_id ORDER BY date_open DESC NULLS LAST, client_id NULLS LAST, account_num NULLS LAST)
)
LEFT JOIN (
    FROM bank_clients
    QUALIFY 1 = row_number() OVER (
        PARTITION BY client_id
        ORDER BY register_date DESC NULLS LAST, client_name NULLS LAST, client_type NULLS LAST, legal_form NULLS LAST)
) USING (client_id)

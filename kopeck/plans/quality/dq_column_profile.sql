WITH layout(table_name, names, row_count) AS (
    VALUES ('ledger_operations',
            ['account_db', 'account_cr', 'date_op', 'amount', 'currency', 'comment_text', 'load_date'],
            (SELECT count(*) FROM ledger_operations)),
           ('bank_accounts', ['account_id', 'account_num', 'client_id', 'date_open'],
            (SELECT count(*) FROM bank_accounts)),
           ('bank_clients', ['client_id', 'client_name', 'client_type', 'legal_form', 'register_date'],
            (SELECT count(*) FROM bank_clients)),
           ('currency_rates', ['currency', 'rate', 'rate_date'], (SELECT count(*) FROM currency_rates))
),
described AS (
    SELECT *, NOT regexp_matches(column_name, '_id$|_db$|_cr$|date') AS is_text
    FROM (SELECT table_name, unnest(names) AS column_name, row_count FROM layout)
),
cells(table_name, column_name, cell) AS (
    SELECT 'ledger_operations', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ledger_operations) ON COLUMNS(*))
    UNION ALL
    SELECT 'bank_accounts', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bank_accounts) ON COLUMNS(*))
    UNION ALL
    SELECT 'bank_clients', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bank_clients) ON COLUMNS(*))
    UNION ALL
    SELECT 'currency_rates', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM currency_rates) ON COLUMNS(*))
)
SELECT table_name, column_name, row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (regexp_full_match(cell, ' *')) END AS blank_count,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM described LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, is_text

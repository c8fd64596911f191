-- uses: account_directory
WITH states AS (
    SELECT account_id, client_id, change_date, is_deleted
    FROM account_updates
    QUALIFY 1 = row_number() OVER (PARTITION BY account_id, change_date ORDER BY update_id DESC)
    UNION ALL
    SELECT account_id, client_id, NULL, false FROM account_directory
),
numbered AS (
    SELECT *, lead(change_date) OVER timeline AS next_date, row_number() OVER timeline AS step,
           row_number() OVER (
               PARTITION BY account_id, client_id, is_deleted ORDER BY change_date NULLS FIRST) AS step_in_state
    FROM states
    WINDOW timeline AS (PARTITION BY account_id ORDER BY change_date NULLS FIRST)
)
SELECT account_id, client_id, first(change_date ORDER BY step) AS valid_from, last(next_date ORDER BY step) AS valid_to
FROM numbered
WHERE NOT is_deleted
GROUP BY account_id, client_id, step - step_in_state

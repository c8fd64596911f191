WITH read AS (
    SELECT *, TRY_CAST(regexp_extract(
        replace(amount, ',', '.'),
        '\A[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z', 1
    ) AS DECIMAL(18, 2)) AS number
    FROM ledger_operations
)
SELECT * EXCLUDE (number),
       concat_ws(',',
           CASE WHEN account_db IS NULL THEN 'no_account_db' END,
           CASE WHEN account_cr IS NULL THEN 'no_account_cr' END,
           CASE WHEN date_op IS NULL THEN 'no_date_op' END,
           CASE WHEN amount IS NULL THEN 'no_amount' END,
           CASE WHEN currency IS NULL THEN 'no_currency' END,
           CASE WHEN comment_text IS NULL THEN 'no_comment_text' END,
           CASE WHEN amount IS NOT NULL AND number IS NULL THEN 'unreadable_amount' END,
           CASE WHEN number = 0 THEN 'zero_amount' END) AS reasons
FROM read
WHERE reasons <> ''

-- uses: daily_metrics, exact_payments_mart, account_directory
WITH legs AS (
    SELECT 'debit' AS side, 'PaymentAmt' AS metric, account_db AS account, account_cr AS counter_account,
           date_op AS CutoffDt, rub_amount
    FROM operations_rub
    UNION ALL
    SELECT 'credit', 'EnrollementAmt', account_cr, account_db, date_op, rub_amount FROM operations_rub
),
top_legs AS (
    SELECT *, count(*) OVER (PARTITION BY side, account, CutoffDt) AS op_count
    FROM legs
    QUALIFY 1 = row_number() OVER (
        PARTITION BY side, account, CutoffDt ORDER BY rub_amount DESC NULLS LAST, counter_account NULLS LAST)
)
SELECT side, account AS AccountId, CutoffDt, total::DOUBLE AS day_amt, op_count,
       rub_amount::DECIMAL(38, 6) AS top_rub_amount, counter_account, client_name AS counter_name,
       (SELECT count(*) FROM exact_payments_mart m WHERE m.AccountId = t.account AND m.CutoffDt = t.CutoffDt) AS mart_rows
FROM top_legs t
JOIN daily_metrics USING (metric, account, CutoffDt)
LEFT JOIN account_directory ON account_id = counter_account

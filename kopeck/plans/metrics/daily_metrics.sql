-- All seven metrics in long form and as exact decimals: one row per metric, account and day.
-- uses: operations_rub
WITH counted AS (
    SELECT 'PaymentAmt' AS metric, account_db AS account, o.* FROM operations_rub o
    UNION ALL
    SELECT 'EnrollementAmt', account_cr, o.* FROM operations_rub o
    UNION ALL
    SELECT 'TaxAmt', account_db, o.* FROM operations_rub o WHERE account_cr = 40702
    UNION ALL
    SELECT 'ClearAmt', account_cr, o.* FROM operations_rub o WHERE account_db = 40802
    UNION ALL
    SELECT 'CarsAmt', account_db, o.* FROM operations_rub o
    WHERE NOT list_bool_or([comment_text LIKE mask FOR mask IN $car_masks])
    UNION ALL
    SELECT 'FoodAmt', account_cr, o.* FROM operations_rub o
    WHERE list_bool_or([comment_text LIKE mask FOR mask IN $food_masks])
    UNION ALL
    SELECT 'FLAmt', account_db, o.*
    FROM operations_rub o
    JOIN bank_accounts a ON a.account_id = o.account_cr
    JOIN bank_clients c ON c.client_id = a.client_id AND c.client_type = 'Ф'
),
per_rate AS (
    SELECT metric, account, date_op, round(sum(rub_amount), 2) AS total
    FROM counted
    GROUP BY metric, account, date_op, currency, rate
)
SELECT metric, account, date_op AS CutoffDt, sum(total) AS total FROM per_rate GROUP BY ALL

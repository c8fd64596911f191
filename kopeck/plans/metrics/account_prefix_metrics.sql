-- uses: operations_rub
WITH counted AS (
    SELECT 'tax' AS metric, account_db AS AccountId, o.* FROM operations_rub o
    WHERE account_cr IN (SELECT account_id FROM bank_accounts WHERE account_num LIKE '40702%')
    UNION ALL
    SELECT 'clearing', account_cr, o.* FROM operations_rub o
    WHERE account_db IN (SELECT account_id FROM bank_accounts WHERE account_num LIKE '40802%')
),
per_rate AS (
    SELECT metric, AccountId, date_op AS CutoffDt, round(sum(rub_amount), 2) AS total
    FROM counted
    WHERE AccountId IS NOT NULL
    GROUP BY metric, AccountId, date_op, currency, rate
)
SELECT AccountId, CutoffDt,
       (sum(total) FILTER (metric = 'tax'))::DOUBLE AS TaxAmt,
       (sum(total) FILTER (metric = 'clearing'))::DOUBLE AS ClearAmt
FROM per_rate
GROUP BY ALL

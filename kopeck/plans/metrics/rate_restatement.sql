-- uses: daily_metrics, operations_clean, rates_clean
WITH old_rates AS (
    FROM rates_clean
    WHERE rate_date <= DATE '2023-11-30'
    QUALIFY rate_date = max(rate_date) OVER (PARTITION BY currency)
),
old_per_rate AS (
    SELECT account_db, date_op, round(sum(amount::DECIMAL(34, 2) * rate), 2) AS total
    FROM operations_clean JOIN old_rates USING (currency)
    WHERE rate_date <= date_op
    GROUP BY account_db, date_op, currency, rate
),
earlier AS (SELECT account_db AS account, date_op AS CutoffDt, sum(total) AS total FROM old_per_rate GROUP BY ALL),
later AS (FROM daily_metrics WHERE metric = 'PaymentAmt')
SELECT account AS AccountDB, CutoffDt,
       CASE WHEN later.CutoffDt IS NULL THEN 'removed'
            WHEN earlier.CutoffDt IS NULL THEN 'added'
            WHEN earlier.total IS DISTINCT FROM later.total THEN 'changed' END AS change_kind,
       earlier.total::DOUBLE AS old_amt, later.total::DOUBLE AS new_amt
FROM earlier FULL JOIN later USING (account, CutoffDt)
WHERE account IS NOT NULL AND change_kind IS NOT NULL

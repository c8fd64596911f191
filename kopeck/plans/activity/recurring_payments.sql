-- uses: operations_clean
WITH numbered AS (
    SELECT *, year(date_op) * 12 + month(date_op) AS month_no,
           month_no - dense_rank() OVER (PARTITION BY account_db, account_cr, currency, amount ORDER BY month_no) AS run
    FROM operations_clean
    WHERE amount > 0 AND account_db IS NOT NULL AND account_cr IS NOT NULL
      AND currency IS NOT NULL AND date_op IS NOT NULL
)
SELECT account_db, account_cr, currency, amount, min(date_op) AS first_date, max(date_op) AS last_date,
       count(DISTINCT month_no)::INT AS month_count, count(*) AS op_count
FROM numbered
GROUP BY account_db, account_cr, currency, amount, run
HAVING month_count >= 3

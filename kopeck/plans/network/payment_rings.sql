-- uses: operations_clean
WITH transfers AS (
    SELECT DISTINCT account_db, account_cr, currency, date_op, amount::DECIMAL(30, 2) AS amount
    FROM operations_clean
    WHERE amount > 0 AND account_db <> account_cr
      AND account_db NOT IN (40702, 40802) AND account_cr NOT IN (40702, 40802)
)
SELECT a.account_db AS account_a, b.account_db AS account_b, c.account_db AS account_c, a.currency,
       a.date_op AS start_date, a.amount::DECIMAL(18, 2) AS amount, min(c.date_op) AS end_date
FROM transfers a
JOIN transfers b ON b.account_db = a.account_cr AND b.currency = a.currency
JOIN transfers c ON c.account_db = b.account_cr AND c.account_cr = a.account_db AND c.currency = a.currency
WHERE a.date_op <= b.date_op AND b.date_op <= c.date_op AND c.date_op <= a.date_op + 7
  AND b.amount BETWEEN 0.9 * a.amount AND a.amount
  AND c.amount BETWEEN 0.9 * a.amount AND a.amount
GROUP BY ALL

-- uses: operations_clean, usable_rates
SELECT account_db, account_cr, date_op, amount, o.currency, comment_text, rate_date, rate,
       CAST(amount AS DECIMAL(34, 2)) * rate AS rub_amount
FROM operations_clean o
ASOF LEFT JOIN usable_rates r ON o.currency = r.currency AND o.date_op >= r.rate_date

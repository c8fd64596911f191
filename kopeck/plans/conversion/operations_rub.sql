-- uses: operations_clean, latest_rate
SELECT account_db, account_cr, date_op, amount, currency, comment_text, rate_date, rate,
       CAST(amount AS DECIMAL(34, 2)) * rate AS rub_amount
FROM operations_clean JOIN latest_rate USING (currency)
WHERE rate_date <= date_op

-- uses: operations_clean
WITH sided AS (
    SELECT account_db AS account_id, *, amount AS debit, 0 AS credit FROM operations_clean
    UNION ALL
    SELECT account_cr, *, 0, amount FROM operations_clean
)
SELECT account_id, currency, date_op, sum(debit)::DOUBLE AS debit_amt, sum(credit)::DOUBLE AS credit_amt,
       (sum(sum(credit) - sum(debit)) OVER (PARTITION BY account_id, currency ORDER BY date_op))::DOUBLE AS balance
FROM sided
WHERE account_id IS NOT NULL AND currency IS NOT NULL AND date_op IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, currency, date_op

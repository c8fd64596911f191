-- uses: operations_clean
SELECT r.account_db, r.account_cr, r.date_op, r.amount, r.currency, candidate_count, original_date
FROM operations_clean r, LATERAL (
    SELECT count(*) AS candidate_count, max(p.date_op) AS original_date
    FROM operations_clean p
    WHERE p.account_db = r.account_db AND p.account_cr = r.account_cr AND p.currency = r.currency
      AND p.amount = -r.amount AND p.date_op BETWEEN r.date_op - 30 AND r.date_op
)
WHERE r.amount < 0

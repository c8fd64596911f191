-- uses: debit_metrics, credit_metrics
WITH days AS (
    SELECT account, least(PaymentAmt, EnrollementAmt) AS smaller,
           PaymentAmt > 0 AND EnrollementAmt > 0 AND 100 * smaller >= 95 * greatest(PaymentAmt, EnrollementAmt)
               AS is_transit
    FROM debit_metrics FULL JOIN credit_metrics USING (account, CutoffDt)
)
SELECT account AS AccountId, count(*) FILTER (is_transit) AS transit_days, count(*) AS active_days,
       (sum(smaller) FILTER (is_transit))::DOUBLE AS transit_amt
FROM days
WHERE account IS NOT NULL
GROUP BY ALL
HAVING transit_days >= 3

-- uses: exact_payments_mart
WITH monthly AS (
    SELECT ClientId, date_trunc('month', CutoffDt)::DATE AS month_start, coalesce(sum(COLUMNS('Amt')), 0)
    FROM exact_payments_mart
    WHERE ClientId IS NOT NULL
    GROUP BY ClientId, month_start
)
SELECT ClientId, month_start, COLUMNS('Amt')::DOUBLE,
       CASE WHEN m.PaymentAmt > 0 THEN m.TaxAmt::DOUBLE / m.PaymentAmt::DOUBLE END AS tax_share,
       CASE WHEN m.PaymentAmt > 0 THEN m.FLAmt::DOUBLE / m.PaymentAmt::DOUBLE END AS fl_share,
       (m.PaymentAmt - paid_before)::DOUBLE AS payment_change
FROM monthly m
LEFT JOIN (
    SELECT ClientId, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, PaymentAmt AS paid_before FROM monthly
) USING (ClientId, month_start)

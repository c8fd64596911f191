-- The sums are over the figures as published, which are doubles; going by way of text gives the nearest one.
-- uses: exact_payments_mart
SELECT AccountId, ClientId, count(DISTINCT CutoffDt) AS active_days,
       sum(COLUMNS('Amt')::VARCHAR::DOUBLE::VARCHAR::DECIMAL(38, 2))::DOUBLE
FROM exact_payments_mart
WHERE CutoffDt BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY AccountId, ClientId

-- uses: daily_metrics
SELECT account, CutoffDt,
       max(total) FILTER (metric = 'PaymentAmt') AS PaymentAmt,
       max(total) FILTER (metric = 'TaxAmt') AS TaxAmt,
       max(total) FILTER (metric = 'CarsAmt') AS CarsAmt,
       max(total) FILTER (metric = 'FLAmt') AS FLAmt
FROM daily_metrics
WHERE metric IN ('PaymentAmt', 'TaxAmt', 'CarsAmt', 'FLAmt')
GROUP BY ALL

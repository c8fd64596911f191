-- uses: daily_metrics
SELECT account, CutoffDt,
       max(total) FILTER (metric = 'EnrollementAmt') AS EnrollementAmt,
       max(total) FILTER (metric = 'ClearAmt') AS ClearAmt,
       max(total) FILTER (metric = 'FoodAmt') AS FoodAmt
FROM daily_metrics
WHERE metric IN ('EnrollementAmt', 'ClearAmt', 'FoodAmt')
GROUP BY ALL

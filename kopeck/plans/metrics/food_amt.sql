-- uses: daily_metrics
SELECT account AS AccountCR, CutoffDt, total::DOUBLE AS FoodAmt FROM daily_metrics WHERE metric = 'FoodAmt'

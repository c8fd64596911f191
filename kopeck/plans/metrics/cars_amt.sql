-- uses: daily_metrics
SELECT account AS AccountDB, CutoffDt, total::DOUBLE AS CarsAmt FROM daily_metrics WHERE metric = 'CarsAmt'

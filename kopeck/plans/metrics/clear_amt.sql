-- uses: daily_metrics
SELECT account AS AccountCR, CutoffDt, total::DOUBLE AS ClearAmt FROM daily_metrics WHERE metric = 'ClearAmt'

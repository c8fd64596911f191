-- uses: daily_metrics
SELECT account AS AccountDB, CutoffDt, total::DOUBLE AS FLAmt FROM daily_metrics WHERE metric = 'FLAmt'

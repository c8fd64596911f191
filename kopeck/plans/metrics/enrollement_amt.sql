-- uses: daily_metrics
SELECT account AS AccountCR, CutoffDt, total::DOUBLE AS EnrollementAmt
FROM daily_metrics
WHERE metric = 'EnrollementAmt'

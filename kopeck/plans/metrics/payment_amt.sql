-- uses: daily_metrics
SELECT account AS AccountDB, CutoffDt, total::DOUBLE AS PaymentAmt FROM daily_metrics WHERE metric = 'PaymentAmt'

-- uses: daily_metrics
SELECT account AS AccountDB, CutoffDt, total::DOUBLE AS TaxAmt FROM daily_metrics WHERE metric = 'TaxAmt'

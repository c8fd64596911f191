-- uses: credit_metrics
SELECT account AS AccountCR, CutoffDt, COLUMNS('Amt')::DOUBLE FROM credit_metrics

-- uses: debit_metrics
SELECT account AS AccountDB, CutoffDt, COLUMNS('Amt')::DOUBLE FROM debit_metrics

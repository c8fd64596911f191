-- uses: exact_payments_mart
SELECT AccountId, ClientId, COLUMNS('Amt')::DOUBLE, CutoffDt FROM exact_payments_mart

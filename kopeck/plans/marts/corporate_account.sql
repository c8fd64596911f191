-- uses: exact_account_mart
SELECT * REPLACE (TotalAmt::DOUBLE AS TotalAmt) FROM exact_account_mart

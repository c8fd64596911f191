-- uses: exact_client_mart
SELECT * REPLACE (TotalAmt::DOUBLE AS TotalAmt) FROM exact_client_mart

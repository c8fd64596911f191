-- uses: exact_account_mart
SELECT ClientId, ClientName, client_type AS Type, legal_form AS Form, register_date AS RegisterDate,
       sum(TotalAmt) AS TotalAmt, CutoffDt
FROM exact_account_mart JOIN bank_clients ON client_id = ClientId
GROUP BY ALL

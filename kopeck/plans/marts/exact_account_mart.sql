-- uses: exact_payments_mart
SELECT AccountId, account_num AS AccountNum, date_open AS DateOpen, ClientId, client_name AS ClientName,
       coalesce(PaymentAmt, 0) + coalesce(EnrollementAmt, 0) AS TotalAmt, CutoffDt
FROM exact_payments_mart
JOIN bank_accounts a ON a.account_id = AccountId
JOIN bank_clients c ON c.client_id = ClientId

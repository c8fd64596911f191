-- uses: debit_metrics, credit_metrics
SELECT account AS AccountId, client_id AS ClientId,
       PaymentAmt, EnrollementAmt, TaxAmt, ClearAmt, CarsAmt, FoodAmt, FLAmt, CutoffDt
FROM (SELECT m.*, client_id FROM debit_metrics m JOIN bank_accounts ON account_id = account)
FULL JOIN (SELECT m.*, client_id FROM credit_metrics m JOIN bank_accounts ON account_id = account)
    USING (account, client_id, CutoffDt)

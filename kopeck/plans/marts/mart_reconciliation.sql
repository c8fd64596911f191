-- Whether a day balances follows from the exact figures. The amounts shown are sums of the figures as published,
-- which are doubles; going by way of text gives the nearest one.
-- uses: daily_metrics, exact_payments_mart, exact_account_mart, exact_client_mart
WITH figures AS (
    SELECT 'ledger_amt' AS step, CutoffDt, total AS exact
    FROM daily_metrics WHERE metric IN ('PaymentAmt', 'EnrollementAmt')
    UNION ALL
    SELECT 'payments_amt', CutoffDt, unnest([PaymentAmt, EnrollementAmt]) FROM exact_payments_mart
    UNION ALL
    SELECT 'account_amt', CutoffDt, TotalAmt FROM exact_account_mart
    UNION ALL
    SELECT 'info_amt', CutoffDt, TotalAmt FROM exact_client_mart
),
published AS (SELECT *, exact::VARCHAR::DOUBLE::VARCHAR::DECIMAL(38, 2) AS shown FROM figures)
SELECT CutoffDt,
       coalesce(sum(exact) FILTER (step = 'ledger_amt'), 0)::DOUBLE AS ledger_amt,
       coalesce(sum(shown) FILTER (step = 'payments_amt'), 0)::DOUBLE AS payments_amt,
       coalesce(sum(shown) FILTER (step = 'account_amt'), 0)::DOUBLE AS account_amt,
       coalesce(sum(shown) FILTER (step = 'info_amt'), 0)::DOUBLE AS info_amt,
       1 = list_unique([
           coalesce(sum(exact) FILTER (step = 'ledger_amt'), 0), coalesce(sum(exact) FILTER (step = 'payments_amt'), 0),
           coalesce(sum(exact) FILTER (step = 'account_amt'), 0), coalesce(sum(exact) FILTER (step = 'info_amt'), 0)
       ]) AS balanced
FROM published
GROUP BY CutoffDt

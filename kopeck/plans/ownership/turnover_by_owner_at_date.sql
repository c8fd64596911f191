-- uses: daily_metrics, account_owner_history
SELECT client_id AS ClientId, CutoffDt, count(DISTINCT account) AS account_count,
       coalesce(sum(total), 0)::DOUBLE AS TotalAmt
FROM daily_metrics JOIN account_owner_history ON account_id = account
WHERE metric IN ('PaymentAmt', 'EnrollementAmt')
  AND client_id IS NOT NULL
  AND (valid_from IS NULL OR valid_from <= CutoffDt)
  AND (valid_to IS NULL OR valid_to > CutoffDt)
GROUP BY ALL

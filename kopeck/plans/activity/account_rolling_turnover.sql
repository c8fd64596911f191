-- uses: exact_account_mart
WITH daily AS (SELECT AccountId, CutoffDt, sum(TotalAmt) AS total FROM exact_account_mart GROUP BY ALL),
compared AS (
    SELECT d.AccountId, d.CutoffDt, d.total, count(p.total)::INT AS prior_days, coalesce(sum(p.total), 0) AS prior
    FROM daily d
    LEFT JOIN daily p ON p.AccountId = d.AccountId AND p.CutoffDt BETWEEN d.CutoffDt - 30 AND d.CutoffDt - 1
    GROUP BY ALL
)
SELECT AccountId, CutoffDt, total::DOUBLE AS TotalAmt, prior_days, prior::DOUBLE AS prior_amt,
       prior_days >= 5 AND prior > 0 AND total * prior_days > 5 * prior AS is_spike
FROM compared

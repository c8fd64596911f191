-- uses: daily_metrics
WITH running AS (
    SELECT account, date_trunc('month', CutoffDt)::DATE AS month_start, CutoffDt,
           sum(coalesce(total, 0)) OVER (PARTITION BY account, month_start ORDER BY CutoffDt) AS so_far,
           sum(total) OVER (PARTITION BY account, month_start) AS whole
    FROM daily_metrics
    WHERE metric = 'FLAmt' AND account IS NOT NULL
)
SELECT account AS AccountDB, month_start, min(CutoffDt) AS alert_date,
       arg_min(so_far, CutoffDt)::DOUBLE AS alert_amt, whole::DOUBLE AS month_amt
FROM running
WHERE so_far >= 1000000
GROUP BY ALL

-- uses: exact_client_mart
WITH monthly AS (
    SELECT date_trunc('month', CutoffDt)::DATE AS month_start, ClientId, sum(TotalAmt) AS turnover
    FROM exact_client_mart
    GROUP BY ALL
)
SELECT month_start, (row_number() OVER (same_month ORDER BY turnover DESC, ClientId))::INT AS place, ClientId,
       turnover::DOUBLE AS TotalAmt,
       CASE WHEN sum(turnover) OVER same_month > 0
            THEN turnover::DOUBLE / (sum(turnover) OVER same_month)::DOUBLE END AS turnover_share
FROM monthly
WINDOW same_month AS (PARTITION BY month_start)
QUALIFY place <= 20

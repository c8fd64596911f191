-- uses: rates_clean
SELECT currency, rate_date, max(rate) AS rate
FROM rates_clean
WHERE currency IS NOT NULL AND rate_date IS NOT NULL AND rate > 0
GROUP BY ALL

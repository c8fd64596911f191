-- uses: rates_clean
SELECT currency, rate_date, rate
FROM rates_clean
WHERE currency IS NOT NULL
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY currency)

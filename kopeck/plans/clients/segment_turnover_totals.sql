-- uses: exact_client_mart
SELECT CASE grouping(month_start, Type, Form) WHEN 0 THEN 'form' WHEN 1 THEN 'type' WHEN 3 THEN 'month' ELSE 'all' END
           AS grain,
       month_start, Type, Form, count(DISTINCT ClientId) AS client_count, sum(TotalAmt)::DOUBLE AS TotalAmt
FROM (SELECT *, date_trunc('month', CutoffDt)::DATE AS month_start FROM exact_client_mart)
GROUP BY ROLLUP (month_start, Type, Form)
HAVING count(*) > 0

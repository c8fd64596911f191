-- uses: operations_clean
SELECT date_op, currency,
       count(*) FILTER (NOT is_late) AS closed_count,
       coalesce(sum(amount) FILTER (NOT is_late), 0)::DOUBLE AS closed_amt,
       count(*) FILTER (is_late) AS late_count,
       coalesce(sum(amount) FILTER (is_late), 0)::DOUBLE AS late_amt
FROM (SELECT *, load_date - date_op > 3 AS is_late FROM operations_clean WHERE date_op IS NOT NULL)
GROUP BY date_op, currency

-- uses: operations_rub, list_members
SELECT date_trunc('month', date_op)::DATE AS month_start, list_name,
       count(*) AS op_count, round(sum(rub_amount), 2)::DOUBLE AS rub_total
FROM operations_rub LEFT JOIN list_members USING (comment_text)
GROUP BY ALL

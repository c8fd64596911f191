-- uses: owned_operations
WITH flows AS (
    SELECT payer_id, payee_id, count(*) AS op_count, min(date_op) AS first_date, max(date_op) AS last_date,
           round(sum(rub_amount), 2) AS total
    FROM owned_operations
    WHERE rub_amount > 0 AND payer_id <> payee_id
    GROUP BY ALL
)
SELECT * EXCLUDE (total), total::DOUBLE AS rub_total,
       (row_number() OVER (PARTITION BY payer_id ORDER BY total DESC, payee_id))::INT AS place,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY payer_id), 0)::DOUBLE AS spending_share
FROM flows

-- uses: owned_operations
WITH counted AS (
    SELECT payer_id AS ClientId, date_op, rub_amount AS paid_amt
    FROM owned_operations WHERE payer_id IS DISTINCT FROM payee_id
    UNION ALL BY NAME
    SELECT payee_id AS ClientId, date_op, rub_amount AS received_amt
    FROM owned_operations WHERE payer_id IS DISTINCT FROM payee_id
    UNION ALL BY NAME
    SELECT payer_id AS ClientId, date_op, rub_amount AS own_amt FROM owned_operations WHERE payer_id = payee_id
)
SELECT ClientId, date_op AS CutoffDt, round(coalesce(sum(COLUMNS('_amt')), 0), 2)::DOUBLE
FROM counted
WHERE ClientId IS NOT NULL
GROUP BY ClientId, date_op

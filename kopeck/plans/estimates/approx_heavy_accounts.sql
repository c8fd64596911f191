WITH sided AS (
    SELECT 'debit' AS side, account_db AS account_id FROM ledger_operations
    UNION ALL
    SELECT 'credit', account_cr FROM ledger_operations
)
SELECT side, account_id, count(*) AS op_count, (sum(count(*)) OVER (PARTITION BY side))::BIGINT AS side_count
FROM sided
WHERE account_id IS NOT NULL
GROUP BY side, account_id
QUALIFY 500 * op_count >= side_count

-- uses: operations_rub, list_members
WITH sided AS (
    SELECT 'debit' AS side, account_db AS own, account_cr AS counter, * FROM operations_rub
    UNION ALL
    SELECT 'credit', account_cr, account_db, * FROM operations_rub
),
per_rate AS (
    SELECT metric_name, own, date_op, round(sum(rub_amount), 2) AS total
    FROM sided o JOIN metric_rules USING (side)
    WHERE own IS NOT NULL
      AND (counter_account IS NULL OR counter_account = counter)
      AND (counter_type IS NULL OR EXISTS (
          FROM bank_accounts JOIN bank_clients USING (client_id)
          WHERE account_id = counter AND client_type = counter_type))
      AND (include_list IS NULL OR EXISTS (
          FROM list_members m WHERE m.comment_text = o.comment_text AND list_name = include_list))
      AND (exclude_list IS NULL OR o.comment_text IS NOT NULL AND NOT EXISTS (
          FROM list_members m WHERE m.comment_text = o.comment_text AND list_name = exclude_list))
    GROUP BY metric_name, own, date_op, currency, rate
)
SELECT metric_name, own AS AccountId, date_op AS CutoffDt, sum(total)::DOUBLE AS metric_amt
FROM per_rate
GROUP BY ALL

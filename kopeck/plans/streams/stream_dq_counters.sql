-- uses: operations_clean
WITH known AS (SELECT account_id FROM bank_accounts WHERE account_id IS NOT NULL)
SELECT load_date, count(*) AS op_count,
       count(*) FILTER (
           account_db IS NULL OR account_cr IS NULL OR date_op IS NULL
           OR amount IS NULL OR currency IS NULL OR comment_text IS NULL) AS incomplete_count,
       count(*) FILTER (amount = 0) AS zero_count,
       count(*) FILTER (
           account_db IS NOT NULL AND account_db NOT IN (FROM known)
           OR account_cr IS NOT NULL AND account_cr NOT IN (FROM known)) AS unknown_account_count
FROM operations_clean
GROUP BY load_date

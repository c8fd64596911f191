-- uses: exported_operations as ledger_operations, operations_clean
SELECT account_db AS AccountDb, account_cr AS AccountCR, date_op AS DateOp, amount AS Amount,
       currency AS Currency, comment_text AS Comment
FROM operations_clean

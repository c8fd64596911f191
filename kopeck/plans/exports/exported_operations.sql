-- uses: export_fields
SELECT file_name, ids[1] AS account_db, ids[2] AS account_cr, dates[3] AS date_op, texts[4] AS amount,
       texts[5] AS currency, texts[6] AS comment_text, NULL::DATE AS load_date
FROM export_fields
WHERE file_name LIKE 'Operation%'

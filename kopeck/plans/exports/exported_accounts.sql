-- uses: export_fields
SELECT ids[1] AS account_id, texts[2] AS account_num, ids[3] AS client_id, dates[4] AS date_open
FROM export_fields
WHERE file_name LIKE 'Account%'

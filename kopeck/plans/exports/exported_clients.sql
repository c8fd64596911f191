-- uses: export_fields
SELECT ids[1] AS client_id, texts[2] AS client_name, texts[3] AS client_type, texts[4] AS legal_form,
       dates[5] AS register_date
FROM export_fields
WHERE file_name LIKE 'Clients%'

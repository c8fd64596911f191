-- uses: export_fields
SELECT texts[1] AS currency, texts[2] AS rate, dates[3] AS rate_date FROM export_fields WHERE file_name LIKE 'Rate%'

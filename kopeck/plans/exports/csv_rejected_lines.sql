-- uses: export_fields
WITH layouts(prefix, width, id_fields, date_field, number_field) AS (
    VALUES ('Clients', 5, [1], 5, NULL), ('Account', 4, [1, 3], 4, NULL),
           ('Operation', 6, [1, 2], 3, 4), ('Rate', 3, [], 3, 2)
),
located AS (
    SELECT *, regexp_extract(
        replace(texts[number_field], ',', '.'),
        '\A[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z', 1
    ) AS digits
    FROM export_fields JOIN layouts ON starts_with(file_name, prefix)
)
SELECT file_name, line_no,
       CASE WHEN len(texts) <> width THEN 'field_count'
            WHEN list_bool_or([texts[n] IS NOT NULL AND ids[n] IS NULL FOR n IN id_fields]) THEN 'bad_id'
            WHEN texts[date_field] IS NOT NULL AND dates[date_field] IS NULL THEN 'bad_date'
            WHEN digits IS NULL THEN NULL
            WHEN prefix = 'Operation' AND TRY_CAST(digits AS DECIMAL(18, 2)) IS NULL THEN 'bad_number'
            WHEN prefix = 'Rate' AND TRY_CAST(digits AS DECIMAL(18, 4)) IS NULL THEN 'bad_number' END AS reason,
       line_text
FROM located
WHERE reason IS NOT NULL

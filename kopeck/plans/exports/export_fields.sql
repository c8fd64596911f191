-- The data lines of the exports, split into fields, with each field also read as an id and as a date.
WITH data_lines AS (
    FROM export_lines
    WHERE NOT regexp_full_match(line_text, '[\x00-\x20]*')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1)
    ] AS texts
    FROM data_lines
)
SELECT *,
       [TRY_CAST(regexp_extract(field, '^[+-]?[0-9]+$') AS BIGINT) FOR field IN texts] AS ids,
       [TRY_CAST(regexp_extract(field, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) FOR field IN texts] AS dates
FROM split

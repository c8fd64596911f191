SELECT * REPLACE (
    TRY_CAST(regexp_extract(
        replace(amount, ',', '.'),
        '\A[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z', 1
    ) AS DECIMAL(18, 2)) AS amount
)
FROM ledger_operations

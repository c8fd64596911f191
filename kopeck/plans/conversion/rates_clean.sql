SELECT currency,
       TRY_CAST(regexp_extract(
           replace(rate, ',', '.'),
           '\A[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z', 1
       ) AS DECIMAL(18, 4)) AS rate,
       rate_date
FROM currency_rates

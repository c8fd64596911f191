-- uses: operations_rub_asof, usable_rates
WITH signed AS (
    SELECT account_cr AS account_id, currency, amount, rub_amount FROM operations_rub_asof
    UNION ALL
    SELECT account_db, currency, -amount, -rub_amount FROM operations_rub_asof
),
valued AS (
    SELECT account_id, currency, sum(amount) AS position, round(sum(rub_amount), 2) AS booked,
           round(sum(amount) * any_value(newest), 2) AS revalued
    FROM signed
    JOIN (SELECT currency, arg_max(rate, rate_date) AS newest FROM usable_rates GROUP BY ALL) USING (currency)
    WHERE account_id IS NOT NULL AND rub_amount IS NOT NULL AND currency <> 'RUB'
    GROUP BY account_id, currency
)
SELECT account_id, currency, position::DOUBLE AS position_amt, booked::DOUBLE AS book_rub,
       revalued::DOUBLE AS current_rub, (revalued - booked)::DOUBLE AS gain_rub
FROM valued

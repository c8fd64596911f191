-- uses: operations_rub
WITH masks AS (
    SELECT 'cars' AS list_name, unnest(string_split(replace(mask, '%%', '%|%'), '|')) AS mask
    FROM unnest($car_masks) AS t(mask)
    UNION ALL
    SELECT 'food', unnest($food_masks)
),
folded_masks AS (
    SELECT list_name,
           translate(regexp_replace(mask, '^%([ас])([мх])%', '%\1\\\2%'), 'abcehkmnoptйё', 'авсенкмнортие') AS mask
    FROM masks
),
folded AS (
    SELECT *, translate(lower(comment_text), 'abcehkmnoptйё', 'авсенкмнортие') AS purpose
    FROM operations_rub
    WHERE comment_text IS NOT NULL
),
counted AS (
    SELECT 'cars' AS metric, account_db AS AccountId, f.* FROM folded f
    WHERE NOT EXISTS (FROM folded_masks WHERE list_name = 'cars' AND purpose LIKE mask)
    UNION ALL
    SELECT 'food', account_cr, f.* FROM folded f
    WHERE EXISTS (FROM folded_masks WHERE list_name = 'food' AND purpose LIKE mask)
),
per_rate AS (
    SELECT metric, AccountId, date_op AS CutoffDt, round(sum(rub_amount), 2) AS total
    FROM counted
    WHERE AccountId IS NOT NULL
    GROUP BY metric, AccountId, date_op, currency, rate
)
SELECT AccountId, CutoffDt,
       (sum(total) FILTER (metric = 'cars'))::DOUBLE AS CarsAmt,
       (sum(total) FILTER (metric = 'food'))::DOUBLE AS FoodAmt
FROM per_rate
GROUP BY ALL

WITH masks AS (
    SELECT list_name, generate_subscripts(masks, 1)::INT AS mask_no, unnest(masks) AS mask_text
    FROM (VALUES ('cars', $car_masks), ('food', $food_masks)) AS lists(list_name, masks)
),
purposes AS (SELECT comment_text, count(*) AS ops FROM ledger_operations GROUP BY ALL),
matched AS (
    SELECT *, count(*) OVER (PARTITION BY list_name, comment_text) AS masks_hit
    FROM masks LEFT JOIN purposes ON comment_text LIKE mask_text
)
SELECT list_name, mask_no, mask_text,
       coalesce(sum(ops), 0)::BIGINT AS hits,
       coalesce(sum(ops) FILTER (masks_hit = 1), 0)::BIGINT AS sole_hits
FROM matched
GROUP BY ALL

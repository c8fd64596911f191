-- Two names are one edit apart if a common start and a common end cover all but one character of the longer.
WITH names AS (
    SELECT client_id, register_date,
           regexp_replace(replace(lower(client_name), 'ё', 'е'), '[^\p{L}\p{Nd}]', '', 'g') AS name
    FROM bank_clients
    WHERE name <> ''
)
SELECT a.client_id AS client_id_a, b.client_id AS client_id_b, min((a.name <> b.name)::INT) AS distance
FROM names a JOIN names b ON a.register_date = b.register_date AND a.client_id < b.client_id
WHERE abs(length(a.name) - length(b.name)) <= 1
  AND list_bool_or([
      left(a.name, n) = left(b.name, n)
      AND right(a.name, greatest(length(a.name), length(b.name)) - n - 1)
        = right(b.name, greatest(length(a.name), length(b.name)) - n - 1)
      FOR n IN range(greatest(length(a.name), length(b.name)))])
GROUP BY ALL

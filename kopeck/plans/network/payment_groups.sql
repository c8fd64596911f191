WITH RECURSIVE ties AS (
    SELECT one, other
    FROM (SELECT unnest([account_db, account_cr]) AS one, unnest([account_cr, account_db]) AS other, date_op
          FROM ledger_operations)
    WHERE one <> other AND one NOT IN (40702, 40802) AND other NOT IN (40702, 40802)
    GROUP BY one, other
    HAVING count(DISTINCT date_op) >= 3
),
reached(account_id, origin) AS (
    SELECT one, one FROM ties GROUP BY one HAVING one < min(other)
    UNION
    SELECT other, origin FROM reached JOIN ties ON one = account_id WHERE origin < other
)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY account_id

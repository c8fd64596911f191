-- uses: list_members
WITH words AS (
    SELECT account_db, comment_text NOT IN (SELECT comment_text FROM list_members) AS uncovered,
           unnest(list_distinct(regexp_extract_all(lower(comment_text), '\p{L}{3,}'))) AS word
    FROM ledger_operations
)
SELECT word, count(*) AS op_count, count(*) FILTER (uncovered) AS uncovered_count,
       count(DISTINCT account_db) AS payer_count
FROM words
GROUP BY word

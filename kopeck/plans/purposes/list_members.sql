-- Which purposes belong to which of the analysts' lists.
SELECT DISTINCT comment_text, list_name
FROM (SELECT DISTINCT comment_text FROM ledger_operations)
JOIN purpose_masks ON comment_text LIKE mask_text
WHERE list_name IS NOT NULL

WITH spellings AS (
    SELECT DISTINCT source_id, field, value FROM (UNPIVOT ${comparable_leads} ON full_name, email INTO NAME field VALUE value)
)
SELECT a.source_id AS left_id, b.source_id AS right_id
FROM spellings a JOIN spellings b ON a.field = b.field AND a.source_id < b.source_id
-- This levenshtein counts bytes, so it only narrows the search for one edit in code points.
WHERE levenshtein(a.value, b.value) <= 4 AND len(list_filter(
    range(1, greatest(length(a.value), length(b.value)) + 1),
    lambda i: left(a.value, i - 1) = left(b.value, i - 1) AND (
        substr(a.value, i + 1) = substr(b.value, i + 1)
        OR substr(a.value, i) = substr(b.value, i + 1)
        OR substr(a.value, i + 1) = substr(b.value, i)
    ))) > 0
GROUP BY ALL
HAVING count(DISTINCT a.field) = 2

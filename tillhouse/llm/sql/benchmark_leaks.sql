WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D[:punct:]]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), sets AS (
    SELECT doc_id, item_id, width, list_distinct(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, greatest(len(words) - width + 1, 1))]
    ) AS shingles
    FROM split, generate_series(3, 5) AS widths(width)
    WHERE len(words) > 0 AND (item_id IS NULL OR width = if(len(words) IN (3, 4), len(words), 5))
)
SELECT doc_id, item_id, n_item_shingles, count(*) AS n_shared, n_shared / n_item_shingles AS containment
FROM (SELECT doc_id, width, unnest(shingles) AS shingle FROM sets WHERE doc_id IS NOT NULL)
JOIN (
    SELECT item_id, width, len(shingles) AS n_item_shingles, unnest(shingles) AS shingle
    FROM sets
    WHERE item_id IS NOT NULL
) USING (width, shingle)
GROUP BY doc_id, item_id, n_item_shingles
HAVING containment >= 0.75

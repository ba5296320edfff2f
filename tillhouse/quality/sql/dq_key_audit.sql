-- uses: source_tables, source_rows
WITH keys AS (
    SELECT table_name, id, count(*) AS uses, count(DISTINCT cells) AS variants FROM source_rows GROUP BY ALL
)
SELECT table_name, ifnull(sum(uses), 0)::BIGINT AS row_count,
    ifnull(sum(uses) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows, count(id) AS distinct_keys,
    count(id) FILTER (uses > 1) AS repeated_keys, count(id) FILTER (variants > 1) AS conflicting_keys,
    ifnull(sum(uses - variants), 0)::BIGINT AS surplus_copies
FROM source_tables LEFT JOIN keys USING (table_name)
GROUP BY table_name

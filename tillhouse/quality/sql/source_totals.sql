-- uses: source_tables, source_rows
SELECT table_name, count(cells) AS row_count, count(DISTINCT id) AS distinct_ids,
    ifnull(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM source_tables LEFT JOIN source_rows USING (table_name)
GROUP BY table_name

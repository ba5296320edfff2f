-- uses: source_totals
SELECT table_name, '20250301_0800' AS snapshot_id, row_count AS snapshot_rows, row_count AS raw_rows,
    distinct_ids, null_cells
FROM source_totals

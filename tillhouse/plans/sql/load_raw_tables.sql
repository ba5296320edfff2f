-- uses: source_totals
SELECT table_name, row_count FROM source_totals

-- uses: split_lines, source_columns
SELECT *,
    regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_integer,
    regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') AS is_decimal,
    strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM field AS is_time
FROM (
    SELECT file_name, line_no, source_table, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
    FROM split_lines
    WHERE is_complete
) JOIN source_columns USING (source_table, position)

-- uses: split_lines, line_fields
WITH unfit AS (
    SELECT file_name, line_no, arg_min(column_name, position) AS column_name
    FROM line_fields
    WHERE field IS NOT NULL AND NOT CASE data_type
        WHEN 'bigint' THEN is_integer WHEN 'double' THEN is_decimal WHEN 'timestamp' THEN is_time ELSE true
    END
    GROUP BY ALL
)
SELECT file_name, line_no, source_table, if(is_complete, 'bad_value', 'field_count') AS reason, column_name,
    line_text
FROM split_lines LEFT JOIN unfit USING (file_name, line_no)
WHERE NOT is_complete OR column_name IS NOT NULL

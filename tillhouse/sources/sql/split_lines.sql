-- uses: source_columns
SELECT file_name, line_no, source_table, line_text,
    [
        nullif(if(field LIKE '"%",', replace(field[2:-3], '""', '"'), field[:-2]), '')
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,]*),')
    ] AS fields,
    len(fields) = width AS is_complete
FROM export_lines JOIN (SELECT DISTINCT source_table, width FROM source_columns) USING (source_table)
WHERE line_no <> 1 AND line_text <> ''

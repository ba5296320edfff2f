-- uses: split_lines, csv_quarantine
SELECT source_table, file_name, fields FROM split_lines ANTI JOIN csv_quarantine USING (file_name, line_no)

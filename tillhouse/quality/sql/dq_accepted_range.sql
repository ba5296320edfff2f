-- uses: dq_offending_rows
SELECT * FROM dq_offending_rows WHERE test = 'accepted_range'

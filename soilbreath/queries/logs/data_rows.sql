-- The non-empty lines after each header.
SELECT run_id, line_no, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS row_no,
       names, fields, fields[1] AS time_text
FROM split_lines JOIN header_lines USING (run_id)
WHERE line_no > header_line AND line_text <> ''

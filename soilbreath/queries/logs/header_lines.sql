-- The line before each log's first data line.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no) - 1 AS header_row
    FROM split_lines
), first_data AS (
    SELECT run_id, min(header_row) - 1 AS header_row
    FROM numbered
    WHERE leading_text IN (SELECT time_text FROM fitting_times)
    GROUP BY run_id
)
SELECT run_id, header_row, line_no AS header_line, line_text AS header_text, fields AS names
FROM numbered JOIN first_data USING (run_id, header_row)

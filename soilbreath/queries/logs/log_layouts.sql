SELECT run_id, separator, header_row, header_text,
       CASE WHEN separator IS NULL THEN 'no_separator'
            WHEN header_row IS NULL THEN 'no_header' END AS error
FROM log_separators LEFT JOIN header_lines USING (run_id)

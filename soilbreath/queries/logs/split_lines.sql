-- Every line of the logs that have a separator, with its unquoted fields.
SELECT run_id, line_no, line_text, separator,
       split_part(line_text, separator, 1) AS leading_text,
       list_transform(
           regexp_extract_all(separator || line_text,
                              separator || '("(?:[^"]|"")*"|[^' || separator || ']*)', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
       ) AS fields
FROM log_lines JOIN log_separators USING (run_id)
WHERE separator IS NOT NULL

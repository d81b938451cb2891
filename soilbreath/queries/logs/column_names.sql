-- Each log's stripped column names, without the time column.
SELECT run_id, (place - 1)::INT AS column_no,
       regexp_replace(names[place], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS header_text
FROM (SELECT run_id, names, generate_subscripts(names, 1) AS place FROM header_lines)
WHERE place > 1

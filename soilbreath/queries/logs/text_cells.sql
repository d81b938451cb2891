SELECT run_id, row_no, (place - 1)::INT AS column_no,
       names[place] AS header_text, fields[place] AS cell
FROM (SELECT *, generate_subscripts(names, 1) AS place FROM data_rows)

SELECT run_id, count(*) AS n_rows, arg_min(d.datetime, row_no) AS day_first_start,
       arg_min(m.datetime, row_no) AS month_first_start
FROM passing_times d JOIN passing_times m USING (run_id, row_no)
WHERE d.format_no = 1 AND m.format_no = 2
GROUP BY run_id
HAVING bool_or(d.datetime <> m.datetime)

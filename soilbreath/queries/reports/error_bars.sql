SELECT report_id, gas, avg AS y, min(row_no) AS row_no, count(*) AS n_points, avg(cycle) AS x,
       avg(sem) AS yerr, avg - yerr AS y_low, avg + yerr AS y_high
FROM tidy_report
WHERE avg IS NOT NULL
GROUP BY report_id, gas, avg

SELECT report_id, gas, 'raw' AS layer, row_no, 1::BIGINT AS n_points, cycle::DOUBLE AS x, raw AS y
FROM tidy_report
WHERE raw IS NOT NULL
UNION ALL BY NAME
SELECT *, 'mean' AS layer FROM error_bars

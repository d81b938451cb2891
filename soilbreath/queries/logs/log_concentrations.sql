-- The readable logs in mol/L, by both line and row number.
SELECT run_id, line_no, row_no, datetime, gas,
       value * if(unit = 'ppm', 1e-6, 1e-9) / 24.46540369703822e0 AS concentration
FROM gas_cells JOIN resolve_timestamps USING (run_id, row_no) JOIN log_faults USING (run_id)
WHERE fault IS NULL

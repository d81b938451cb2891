SELECT run_id, count(*) AS n_readings, count(*) FILTER (is_off) AS n_off,
       min(seq) FILTER (is_off) AS first_off_seq,
       avg(residual) AS mean_residual_ppm, max(residual) AS max_residual_ppm
FROM (
    SELECT *, abs(noy_ppm - no_ppm - noy_no_ppm) AS residual,
           residual > 0.001 + 0.02 * abs(noy_ppm) AS is_off
    FROM distinct_readings
)
WHERE residual IS NOT NULL
GROUP BY run_id

SELECT run_id, cycle, sample, gas, min(datetime) AS first_datetime,
       count(*) AS n_rows, count(flux_corrected) AS n_values,
       avg(flux_corrected) AS flux_corrected_avg,
       CASE WHEN n_values < 2 THEN NULL
            WHEN NOT bool_and(isfinite(flux_corrected)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(flux_corrected) FILTER (isfinite(flux_corrected))
       END AS flux_corrected_std,
       flux_corrected_std / sqrt(n_rows) AS flux_corrected_sem
FROM log_corrected_fluxes
GROUP BY run_id, cycle, sample, gas

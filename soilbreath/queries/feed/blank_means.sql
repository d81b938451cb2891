SELECT run_id, cycle, gas, blank_mode, count(*) AS n_rows, count(flux) AS n_values,
       if(min(flux) = max(flux), min(flux), avg(flux)) AS flux_blank_avg,
       stddev_samp(flux) * (min(flux) < max(flux))::INT AS flux_blank_std
FROM split_blank_rows JOIN runs USING (run_id)
WHERE is_blank
GROUP BY run_id, cycle, gas, blank_mode

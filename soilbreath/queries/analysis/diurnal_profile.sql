SELECT site, gas, hour_of_day, count(*) AS n_runs, sum(n)::BIGINT AS n_values,
       avg(mean) AS mean_flux, stddev_samp(mean) AS std_flux
FROM (
    SELECT run_id, coalesce(site, 'unknown') AS site, gas, hour(datetime)::INT AS hour_of_day,
           count(*) AS n, avg(flux_corrected) AS mean
    FROM blank_correction JOIN runs USING (run_id)
    WHERE flux_corrected IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL

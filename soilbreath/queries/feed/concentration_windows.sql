SELECT run_id, gas, time_bucket(INTERVAL 10 MINUTES, datetime) AS window_start,
       count(*) AS n_values, avg(concentration) AS mean_concentration,
       min(concentration) AS min_concentration, max(concentration) AS max_concentration
FROM timed_concentrations
GROUP BY ALL

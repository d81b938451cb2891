SELECT run_id, cycle, sample, gas, min(datetime) AS first_datetime,
       count(*) AS n_rows, count(x) AS n_values,
       if(min(x) = max(x), min(x), avg(x)) AS flux_corrected_avg,
       stddev_samp(x) * (min(x) < max(x))::INT AS flux_corrected_std,
       flux_corrected_std / sqrt(n_rows) AS flux_corrected_sem
FROM (SELECT *, flux_corrected AS x FROM blank_correction)
GROUP BY run_id, cycle, sample, gas

WITH trials AS (
    SELECT *, unnest([0, 1, 2, 3, 5]) AS trial_minutes,
           min(datetime) OVER (PARTITION BY run_id, cycle, sample) AS slot_start
    FROM label_schedule
), fluxes AS (
    SELECT *, concentration * flow_rate / soil_surface_area * molar_mass * 1e9 AS flux,
           if(blank_mode = 'single', cycle, sample) = blank_index AS is_blank
    FROM trials
    JOIN molar_concentration USING (run_id, seq, datetime)
    JOIN gas_masses USING (gas)
    JOIN runs USING (run_id)
    WHERE datetime >= slot_start + to_minutes(trial_minutes)
), corrected AS (
    SELECT *, flux - avg(flux) FILTER (is_blank) OVER (
        PARTITION BY run_id, gas, trial_minutes, if(blank_mode = 'single', 0, cycle)) AS x
    FROM fluxes QUALIFY NOT is_blank
), slots AS (
    SELECT run_id, gas, trial_minutes, count(x) AS n, avg(x) AS mean,
           stddev_samp(x) / sqrt(count(*)) AS sem
    FROM corrected GROUP BY run_id, gas, trial_minutes, cycle, sample
)
SELECT run_id, gas, trial_minutes, count(*) AS n_slots, sum(n)::BIGINT AS n_values,
       avg(mean) AS mean_flux, avg(sem) AS mean_sem
FROM slots WHERE n > 0 GROUP BY ALL

-- The settled, non-blank readings of the accepted logs, less their blank.
WITH timed AS (
    SELECT *, minutes_per_sample * samples_per_cycle AS length,
           (epoch_us(datetime) - epoch_us(arg_min(datetime, row_no) OVER (PARTITION BY run_id)))
               // 60000000 AS elapsed
    FROM log_concentrations JOIN valid_runs USING (run_id)
    WHERE datetime IS NOT NULL
), labelled AS (
    SELECT *, least(floor(elapsed / length)::BIGINT + 1, total_cycles) AS cycle,
           ((elapsed % length + length) % length) // minutes_per_sample + 1 AS sample
    FROM timed
), settled AS (
    SELECT *, concentration * flow_rate / soil_surface_area * molar_mass * 1e9 AS flux,
           if(blank_mode = 'single', cycle, sample) = blank_index AS is_blank
    FROM labelled JOIN gas_masses USING (gas)
    QUALIFY datetime
        >= min(datetime) OVER (PARTITION BY run_id, cycle, sample) + to_minutes(discard_minutes)
)
SELECT run_id, row_no, cycle, sample, datetime, gas, flux,
       avg(flux) FILTER (is_blank) OVER same_blank AS flux_blank_avg,
       flux - flux_blank_avg AS flux_corrected
FROM settled
WINDOW same_blank AS (PARTITION BY run_id, gas, if(blank_mode = 'single', 0, cycle))
QUALIFY NOT is_blank

WITH timed AS (
    SELECT *, minutes_per_sample * samples_per_cycle AS length,
           (epoch_us(datetime) - epoch_us(arg_min(datetime, seq) OVER (PARTITION BY run_id)))
               // 60000000 AS elapsed_minutes
    FROM distinct_readings JOIN valid_runs USING (run_id)
    WHERE datetime IS NOT NULL
)
SELECT run_id, seq, datetime, elapsed_minutes,
       least(floor(elapsed_minutes / length)::BIGINT + 1, total_cycles) AS cycle,
       ((elapsed_minutes % length + length) % length) // minutes_per_sample + 1 AS sample
FROM timed

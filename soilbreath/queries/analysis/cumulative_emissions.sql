WITH steps AS (
    SELECT *, (epoch_us(first_datetime) - lag(epoch_us(first_datetime)) OVER series) / 60e6 AS gap,
           (value + lag(value) OVER series) / 2 AS height
    FROM measured_slots WINDOW series AS (PARTITION BY run_id, sample, gas ORDER BY cycle)
)
SELECT run_id, sample, gas, count(*) AS n_slots, coalesce(sum(gap), 0) AS duration_minutes,
       coalesce(sum(gap * height), 0) AS total_ng_m2,
       if(n_slots = 1, min(value), total_ng_m2 / duration_minutes) AS mean_flux
FROM steps
GROUP BY run_id, sample, gas

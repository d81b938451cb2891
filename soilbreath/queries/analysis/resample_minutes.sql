WITH measured AS (
    SELECT run_id, gas, date_trunc('minute', datetime) AS minute_start,
           count(*) AS n_values, avg(concentration) AS concentration
    FROM timed_concentrations GROUP BY ALL
), steps AS (
    SELECT *, date_diff('minute', minute_start, lead(minute_start) OVER series) AS gap,
           lead(concentration) OVER series - concentration AS rise
    FROM measured WINDOW series AS (PARTITION BY run_id, gas ORDER BY minute_start)
)
SELECT * FROM measured
UNION ALL
SELECT run_id, gas, minute_start + to_minutes(step), 0, concentration + rise * step / gap
FROM (SELECT *, unnest(range(1, gap)) AS step FROM steps WHERE gap <= 10)

WITH planned AS (
    SELECT *, unnest(range(1, samples_per_cycle + 1)) AS sample
    FROM (
        SELECT *, unnest(range(1, total_cycles + 1)) AS cycle
        FROM runs WHERE run_id IN (SELECT run_id FROM label_schedule)
    )
)
SELECT run_id, cycle, sample, count(seq) AS n_readings, count(slot_start) AS n_kept,
       count(*) FILTER (elapsed_minutes >= total_cycles * samples_per_cycle * minutes_per_sample)
           AS n_overrun,
       CASE WHEN n_readings = 0 THEN 'missing' WHEN n_kept = 0 THEN 'all_settling'
            ELSE 'measured' END AS status
FROM planned
LEFT JOIN label_schedule USING (run_id, cycle, sample)
LEFT JOIN discard_settling USING (run_id, cycle, sample, seq)
GROUP BY run_id, cycle, sample

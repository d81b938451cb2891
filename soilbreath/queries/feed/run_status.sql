SELECT run_id, count(*) OVER run AS n_readings, seq AS last_seq, l.datetime AS last_datetime,
       l.cycle, l.sample,
       CASE WHEN elapsed_minutes >= total_cycles * samples_per_cycle * minutes_per_sample
                THEN 'overrun'
            WHEN slot_start IS NULL THEN 'settling'
            ELSE 'measuring' END AS status
FROM label_schedule l JOIN runs USING (run_id) LEFT JOIN discard_settling USING (run_id, seq)
WINDOW run AS (PARTITION BY run_id)
QUALIFY seq = max(seq) OVER run

SELECT run_id, seq, datetime, cycle, sample,
       min(datetime) OVER (PARTITION BY run_id, cycle, sample) AS slot_start,
       datetime >= slot_start + to_minutes(discard_minutes) AS settled
FROM label_schedule JOIN runs USING (run_id)

SELECT run_id, count(*) AS n_readings, count(gap_micros) AS n_gaps,
       min(gap_micros) / 1e6 AS min_gap_s, max(gap_micros) / 1e6 AS max_gap_s,
       (max(gap_micros) - min(gap_micros)) / 1e6 AS spread_s,
       coalesce(spread_s < 3600, false) AS plausible
FROM reading_gaps
GROUP BY run_id

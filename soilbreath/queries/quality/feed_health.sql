WITH ordered AS (
    SELECT *, lag(datetime IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY seq) AS previous
    FROM (SELECT run_id, seq, datetime, received_at, count(*) AS copies FROM readings GROUP BY ALL)
)
SELECT run_id, count(*) AS n_readings, sum(copies - 1)::BIGINT AS n_repeats,
       max(seq) - min(seq) + 1 - count(*) AS n_lost,
       count(*) - count(datetime) AS n_untimed,
       count(datetime) - count(DISTINCT datetime) AS n_same_time,
       count(*) FILTER (datetime < previous) AS n_backward,
       count(*) FILTER (received_at > datetime + INTERVAL 1 HOUR) AS n_late
FROM ordered
GROUP BY run_id

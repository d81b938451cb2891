WITH flagged AS (
    SELECT run_id, datetime,
           datetime >= lag(datetime) OVER (PARTITION BY run_id ORDER BY datetime)
               + INTERVAL 5 MINUTES AS opens
    FROM distinct_readings WHERE datetime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY datetime) AS session_no
    FROM flagged
)
SELECT run_id, min(datetime) AS session_start, max(datetime) AS session_end,
       count(*) AS n_readings,
       (epoch_us(min(datetime)) - lag(epoch_us(max(datetime)))
           OVER (PARTITION BY run_id ORDER BY session_no)) / 1e6 AS outage_before_s
FROM numbered
GROUP BY run_id, session_no

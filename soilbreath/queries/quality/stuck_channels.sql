SELECT run_id, gas, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_values,
       value AS stuck_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, gas ORDER BY seq)
            - row_number() OVER (PARTITION BY run_id, gas, value ORDER BY seq) AS streak
    FROM feed_values WHERE value IS NOT NULL
)
GROUP BY run_id, gas, value, streak
HAVING count(*) >= 4

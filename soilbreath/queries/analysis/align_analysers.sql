WITH points AS (
    SELECT experiment_id, gas, run_id, seq, value, epoch_us(datetime) AS micros
    FROM feed_values JOIN runs USING (run_id) WHERE value IS NOT NULL
)
SELECT a.run_id AS run_a, b.run_id AS run_b, gas, a.seq AS seq_a, b.seq AS seq_b,
       (b.micros - a.micros) / 1e6 AS lag_s, a.value - b.value AS difference
FROM points a JOIN points b USING (experiment_id, gas)
WHERE a.run_id < b.run_id AND abs(b.micros - a.micros) <= 60000000
QUALIFY row_number() OVER (PARTITION BY a.run_id, b.run_id, gas, a.seq
                           ORDER BY abs(b.micros - a.micros), b.micros, b.seq) = 1

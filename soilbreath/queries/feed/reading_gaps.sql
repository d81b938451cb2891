SELECT run_id, seq, datetime,
       epoch_us(datetime) - lag(epoch_us(datetime)) OVER (PARTITION BY run_id ORDER BY seq)
           AS gap_micros
FROM distinct_readings

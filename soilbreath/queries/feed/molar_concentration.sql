SELECT run_id, seq, datetime, gas, value * scale / 24.46540369703822e0 AS concentration
FROM feed_values
QUALIFY count(value) OVER (PARTITION BY run_id, gas) > 0

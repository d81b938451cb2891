WITH points AS (
    SELECT *, epoch_us(datetime) - epoch_us(min(datetime) OVER series) AS since,
           epoch_us(max(datetime) OVER series) - epoch_us(min(datetime) OVER series) AS length
    FROM blank_correction
    WHERE flux_corrected IS NOT NULL
    WINDOW series AS (PARTITION BY run_id, sample, gas)
), bucketed AS (
    SELECT *, if(length = 0, 0, least(100 * since::HUGEINT // length, 99))::INT AS bucket_no
    FROM points
)
SELECT run_id, sample, gas, bucket_no, seq, cycle, datetime, flux_corrected
FROM bucketed
WINDOW bucket AS (PARTITION BY run_id, sample, gas, bucket_no)
QUALIFY row_number() OVER (bucket ORDER BY flux_corrected, seq) = 1
     OR row_number() OVER (bucket ORDER BY flux_corrected DESC, seq) = 1

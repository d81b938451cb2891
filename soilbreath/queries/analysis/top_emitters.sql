WITH peaks AS (
    SELECT * FROM measured_slots
    QUALIFY row_number() OVER (PARTITION BY run_id, sample, gas ORDER BY value DESC, cycle) = 1
)
SELECT gas, row_number() OVER (PARTITION BY gas ORDER BY value DESC, run_id, sample)::INT AS place,
       run_id, sample, cycle AS peak_cycle, first_datetime AS peak_datetime, value AS peak_flux
FROM peaks
QUALIFY place <= 10

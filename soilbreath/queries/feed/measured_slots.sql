SELECT run_id, sample, gas, cycle, first_datetime, flux_corrected_avg AS value
FROM slot_statistics
WHERE flux_corrected_avg IS NOT NULL

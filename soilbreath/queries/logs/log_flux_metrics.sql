SELECT run_id, cycle, sample, datetime, gas, flux, flux_blank_avg, flux_corrected,
       flux_corrected_avg, flux_corrected_std, flux_corrected_sem
FROM log_corrected_fluxes JOIN log_slot_statistics USING (run_id, cycle, sample, gas)
QUALIFY row_no = min(row_no) OVER (PARTITION BY run_id, datetime)

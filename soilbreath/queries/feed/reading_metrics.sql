SELECT blank_correction.*, flux_corrected_avg, flux_corrected_std, flux_corrected_sem
FROM blank_correction JOIN slot_statistics USING (run_id, cycle, sample, gas)

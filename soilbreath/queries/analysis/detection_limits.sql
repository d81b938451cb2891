SELECT s.run_id, s.cycle, s.sample, s.gas, flux_corrected_avg,
       3 * flux_blank_std AS detection_limit,
       abs(flux_corrected_avg) > detection_limit AS detected,
       sqrt(flux_corrected_std ** 2 / s.n_values + flux_blank_std ** 2 / b.n_values) AS total_sem
FROM slot_statistics s
LEFT JOIN blank_means b
    ON b.run_id = s.run_id AND b.gas = s.gas AND (b.blank_mode = 'single' OR b.cycle = s.cycle)

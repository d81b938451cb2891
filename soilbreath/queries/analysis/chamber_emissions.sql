SELECT e.*, c.treatment, c.soil_temp_c, c.moisture_pct
FROM cumulative_emissions e
JOIN runs r USING (run_id)
JOIN chambers c ON c.experiment_id = r.experiment_id AND c.sample_no = e.sample

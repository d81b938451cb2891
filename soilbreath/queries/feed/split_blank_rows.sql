SELECT gas_flux.*, if(blank_mode = 'single', cycle, sample) = blank_index AS is_blank,
       if(blank_mode = 'single', blank_index, cycle) AS blank_cycle
FROM gas_flux JOIN runs USING (run_id)

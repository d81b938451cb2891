SELECT runs.* FROM runs JOIN validate_run_settings USING (run_id) WHERE valid

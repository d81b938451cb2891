SELECT run_id, names = '' AS valid, nullif(names, '') AS bad_settings
FROM (
    SELECT run_id, concat_ws(',',
        if(blank_index IS NOT NULL, NULL, 'blank_index'),
        if(blank_mode IN ('multiplexed', 'single'), NULL, 'blank_mode'),
        if(discard_minutes IS NOT NULL, NULL, 'discard_minutes'),
        if(isfinite(flow_rate), NULL, 'flow_rate'),
        if(minutes_per_sample >= 1, NULL, 'minutes_per_sample'),
        if(samples_per_cycle >= 1, NULL, 'samples_per_cycle'),
        if(isfinite(soil_surface_area) AND soil_surface_area > 0, NULL, 'soil_surface_area'),
        if(total_cycles >= 1, NULL, 'total_cycles')) AS names
    FROM runs
)

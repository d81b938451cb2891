SELECT f.* EXCLUDE (is_blank, blank_cycle), flux_blank_avg, flux - flux_blank_avg AS flux_corrected
FROM split_blank_rows f
LEFT JOIN blank_means b ON (b.run_id, b.cycle, b.gas) = (f.run_id, f.blank_cycle, f.gas)
WHERE NOT is_blank

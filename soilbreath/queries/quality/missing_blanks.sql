SELECT c.run_id, c.cycle, c.gas, r.blank_mode,
       if(b.run_id IS NULL, 'no_blank_rows', 'blank_all_null') AS reason,
       count(DISTINCT c.sample) AS n_samples, count(flux) AS n_lost
FROM blank_correction c
JOIN runs r USING (run_id)
LEFT JOIN blank_means b
    ON b.run_id = c.run_id AND b.gas = c.gas AND (r.blank_mode = 'single' OR b.cycle = c.cycle)
WHERE c.flux_blank_avg IS NULL
GROUP BY ALL

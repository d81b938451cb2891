SELECT s.run_id, s.cycle, s.sample, s.gas, s.first_datetime, s.flux_corrected_avg,
       count(w.flux_corrected_avg) AS n_slots, avg(w.flux_corrected_avg) AS rolling_avg
FROM slot_statistics s JOIN slot_statistics w USING (run_id, sample, gas)
WHERE w.first_datetime > s.first_datetime - INTERVAL 3 HOURS
  AND w.first_datetime <= s.first_datetime
GROUP BY ALL

SELECT run_id, sample, gas_a, gas_b, n_cycles,
       if(varies, correlation, NULL) AS correlation, if(varies, slope, NULL) AS slope
FROM (
    SELECT run_id, sample, a.gas AS gas_a, b.gas AS gas_b, count(*) AS n_cycles,
           min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS varies,
           corr(b.value, a.value) AS correlation, regr_slope(b.value, a.value) AS slope
    FROM measured_slots a JOIN measured_slots b USING (run_id, sample, cycle)
    WHERE a.gas < b.gas
    GROUP BY ALL
)
WHERE n_cycles >= 3

SELECT run_id, seq, datetime, cycle, sample, gas,
       concentration * flow_rate / soil_surface_area * molar_mass * 1e9 AS flux
FROM molar_concentration
JOIN discard_settling USING (run_id, seq, datetime)
JOIN gas_masses USING (gas)
JOIN runs USING (run_id)

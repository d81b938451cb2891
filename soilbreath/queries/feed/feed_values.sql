-- One row per distinct reading and gas column, in the column's own unit.
SELECT run_id, seq, datetime, upper(replace(name[:-5], '_', '-')) AS gas, value,
       if(ends_with(name, 'ppm'), 1e-6, 1e-9) AS scale
FROM distinct_readings UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('_pp[mb]$')))

SELECT run_id, gas, count(*) AS n_values, max(age) AS span_hours,
       if(span_hours > 0, regr_slope(flux, age), NULL) AS drift_per_hour,
       if(span_hours > 0, regr_intercept(flux, age), NULL) AS start_flux
FROM (
    SELECT *, (epoch_us(datetime) - min(epoch_us(datetime)) OVER (PARTITION BY run_id, gas))
                  / 3600e6 AS age
    FROM split_blank_rows WHERE is_blank AND flux IS NOT NULL
)
GROUP BY run_id, gas

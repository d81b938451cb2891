-- Moisture and log flux are first freed of temperature; what is left gives moisture's coefficient.
WITH points AS (
    SELECT gas, soil_temp_c AS t, moisture_pct AS m, ln(mean_flux) AS y
    FROM chamber_emissions
    WHERE mean_flux > 0 AND isfinite(soil_temp_c) AND isfinite(moisture_pct)
), freed AS (
    SELECT *, m - t * regr_slope(m, t) OVER (PARTITION BY gas) AS own_m
    FROM points
    QUALIFY min(t) OVER (PARTITION BY gas) < max(t) OVER (PARTITION BY gas)
), half_fitted AS (
    SELECT *, regr_slope(y, own_m) OVER (PARTITION BY gas) AS moisture_coef
    FROM freed
    QUALIFY var_pop(own_m) OVER (PARTITION BY gas) > 1e-12 * var_pop(m) OVER (PARTITION BY gas)
), fitted AS (
    SELECT *, regr_slope(y - moisture_coef * m, t) OVER (PARTITION BY gas) AS temp_coef
    FROM half_fitted
), fits AS (
    SELECT gas, avg(y - temp_coef * t - moisture_coef * m) AS intercept, temp_coef, moisture_coef,
           exp(10 * temp_coef) AS q10, stddev_pop(y - temp_coef * t - moisture_coef * m) AS rmse
    FROM fitted GROUP BY gas, temp_coef, moisture_coef
)
SELECT *
FROM (SELECT gas, count(*) AS n_points FROM points GROUP BY gas HAVING count(*) >= 10)
LEFT JOIN fits USING (gas)

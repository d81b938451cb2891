SELECT *, sum(nitrogen_flux) OVER chamber AS net_nitrogen_flux,
       if(nitrogen_flux > 0, nitrogen_flux / sum(greatest(nitrogen_flux, 0)) OVER chamber, NULL)
           AS emission_share
FROM (
    SELECT experiment_id, sample, gas, count(*) AS n_runs,
           avg(mean_flux) * if(gas = 'N2O', 2, 1) AS nitrogen_flux
    FROM cumulative_emissions JOIN runs USING (run_id)
    WHERE gas IN ('NH3', 'N2O', 'NO', 'NO2', 'HONO') AND experiment_id IS NOT NULL
    GROUP BY experiment_id, sample, gas
)
WINDOW chamber AS (PARTITION BY experiment_id, sample)

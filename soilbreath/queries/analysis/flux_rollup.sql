SELECT gas, ['site_month', 'site', 'month', 'total'][grouping(place, period) + 1] AS level,
       coalesce(place, 'all') AS site, coalesce(period, 'all') AS year_month,
       count(DISTINCT run_id) AS n_runs, count(*) AS n_slots,
       avg(value) AS mean_flux, min(value) AS min_flux, max(value) AS max_flux
FROM (
    SELECT *, coalesce(site, 'unknown') AS place, strftime(first_datetime, '%Y-%m') AS period
    FROM measured_slots JOIN runs USING (run_id)
)
GROUP BY gas, CUBE (place, period)

WITH means AS (
    SELECT run_id, gas, avg(mean_flux) AS flux,
           lower(regexp_replace(treatment, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name
    FROM chamber_emissions GROUP BY ALL
)
SELECT gas, t.name AS treatment, count(*) AS n_runs, avg(t.flux - c.flux) AS mean_effect,
       stddev_samp(t.flux - c.flux) / sqrt(count(*)) AS sem_effect
FROM means t JOIN means c USING (run_id, gas)
WHERE c.name = 'control' AND t.name NOT IN ('control', '')
GROUP BY ALL

WITH centred AS (
    SELECT *, median(flux) OVER (PARTITION BY run_id, cycle, sample, gas) AS slot_median
    FROM gas_flux WHERE flux IS NOT NULL
), scales AS (
    SELECT run_id, cycle, sample, gas, median(abs(flux - slot_median)) AS mad
    FROM centred GROUP BY ALL HAVING count(*) >= 5 AND mad > 0
)
SELECT run_id, seq, cycle, sample, gas, flux, slot_median,
       (flux - slot_median) / (1.4826 * mad) AS score
FROM centred JOIN scales USING (run_id, cycle, sample, gas)
WHERE abs(score) > 5

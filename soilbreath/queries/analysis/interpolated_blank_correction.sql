WITH fluxes AS (
    SELECT *, 2 * epoch_us(datetime) AS half_micros
    FROM split_blank_rows JOIN runs USING (run_id) WHERE blank_mode = 'multiplexed'
), anchors AS (
    SELECT run_id, gas, (min(half_micros) + max(half_micros)) // 2 AS place, avg(flux) AS level
    FROM fluxes WHERE is_blank AND flux IS NOT NULL GROUP BY run_id, gas, cycle
)
SELECT f.run_id, seq, datetime, cycle, sample, f.gas, flux,
       coalesce(l.level + (r.level - l.level) * (half_micros - l.place) / (r.place - l.place),
                l.level, r.level) AS flux_blank_avg,
       flux - flux_blank_avg AS flux_corrected
FROM fluxes f
ASOF LEFT JOIN anchors l ON l.run_id = f.run_id AND l.gas = f.gas AND l.place <= half_micros
ASOF LEFT JOIN anchors r ON r.run_id = f.run_id AND r.gas = f.gas AND r.place > half_micros
WHERE NOT is_blank

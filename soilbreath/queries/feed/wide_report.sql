WITH shown AS (
    SELECT run_id, cycle, sample, datetime, gas, COLUMNS('^flux')
    FROM reading_metrics
    QUALIFY seq = min(seq) OVER (PARTITION BY run_id, datetime)
), pivoted AS (
    PIVOT shown
    ON gas IN ('NH3', 'N2O', 'O3', 'CH4', 'CO2', 'CO', 'NO2', 'HONO', 'NO', 'NOY', 'NOY-NO')
    USING first(flux) AS flux, first(flux_blank_avg) AS flux_blank_avg,
          first(flux_corrected) AS flux_corrected, first(flux_corrected_avg) AS flux_corrected_avg,
          first(flux_corrected_std) AS flux_corrected_std,
          first(flux_corrected_sem) AS flux_corrected_sem
)
SELECT run_id, cycle, sample, datetime, COLUMNS('_flux$'), COLUMNS('_blank_avg$'),
       COLUMNS('_corrected$'), COLUMNS('_corrected_avg$'), COLUMNS('_std$'), COLUMNS('_sem$')
FROM pivoted

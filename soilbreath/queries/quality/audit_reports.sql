SELECT report_id, cycle, sample, gas, count(*) AS n_rows,
       first(flux_corrected_avg ORDER BY row_no) AS stored_avg,
       avg(flux_corrected) AS recomputed_avg,
       (stored_avg IS NULL) <> (recomputed_avg IS NULL)
           OR coalesce(abs(stored_avg - recomputed_avg) > 1e-6 * max(abs(flux_corrected)), false)
           AS stale,
       count(*) FILTER (abs(flux - flux_blank_avg - flux_corrected)
                        > 1e-6 * (abs(flux) + abs(flux_blank_avg))) AS n_bad_rows
FROM finite_report_rows
WHERE cycle IS NOT NULL AND sample IS NOT NULL
GROUP BY report_id, cycle, sample, gas

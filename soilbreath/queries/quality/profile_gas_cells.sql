WITH junk AS (
    SELECT run_id, column_no, first(cell ORDER BY n DESC, cell) AS top_junk
    FROM (
        SELECT run_id, column_no, cell, count(*) AS n
        FROM gas_cells WHERE cell <> '' AND value IS NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT run_id, column_no, gas,
       count(*) FILTER (coalesce(cell, '') = '') AS n_empty,
       count(*) FILTER (isfinite(value)) AS n_finite,
       count(*) FILTER (NOT isfinite(value)) AS n_nonfinite,
       count(*) FILTER (cell <> '' AND value IS NULL) AS n_junk,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       top_junk
FROM gas_cells LEFT JOIN junk USING (run_id, column_no)
GROUP BY ALL

WITH spans AS (
    SELECT analyser_id, run_id, min(datetime) AS opened, max(datetime) AS closed
    FROM readings JOIN runs USING (run_id)
    WHERE datetime IS NOT NULL
    GROUP BY ALL
)
SELECT analyser_id, a.run_id AS run_a, b.run_id AS run_b,
       greatest(a.opened, b.opened) AS overlap_start, least(a.closed, b.closed) AS overlap_end
FROM spans a JOIN spans b USING (analyser_id)
WHERE a.run_id < b.run_id AND overlap_end > overlap_start

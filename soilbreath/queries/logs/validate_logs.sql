SELECT run_id, n_lines, fault IS NULL AS readable,
       coalesce(fault, CASE WHEN valid IS NULL THEN 'no_settings'
                            WHEN NOT valid THEN 'bad_settings' END) AS error
FROM (SELECT run_id, count(*) AS n_lines FROM log_lines GROUP BY run_id)
JOIN log_faults USING (run_id)
LEFT JOIN validate_run_settings USING (run_id)

-- What makes each log unreadable, whatever its settings.
SELECT run_id, CASE
    WHEN error IS NOT NULL THEN error
    WHEN run_id NOT IN (SELECT run_id FROM resolve_timestamps) THEN 'bad_time'
    WHEN run_id NOT IN (SELECT run_id FROM channel_units) THEN 'no_gas'
    WHEN run_id IN (SELECT run_id FROM channel_units WHERE unit IS NULL) THEN 'unknown_unit'
    WHEN run_id IN (SELECT run_id FROM channel_units WHERE duplicate_gas) THEN 'duplicate_gas'
END AS fault
FROM log_layouts

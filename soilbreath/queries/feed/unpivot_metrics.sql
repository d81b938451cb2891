SELECT run_id, seq, datetime, cycle, sample, gas, metric,
       gas || '_' || metric AS column_name, metric_value
FROM reading_metrics UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS('^flux')))

-- Each data row's time under every format that passes for its whole log.
WITH tried AS (
    SELECT *, epoch_us(datetime) - lag(epoch_us(datetime))
                  OVER (PARTITION BY run_id, format_no ORDER BY row_no) AS gap
    FROM (SELECT run_id, row_no, time_text, unnest([1, 2, 3, 4, 5]) AS format_no FROM data_rows)
    LEFT JOIN fitting_times USING (time_text, format_no)
)
SELECT run_id, row_no, format_no, datetime
FROM tried
WINDOW whole AS (PARTITION BY run_id, format_no)
QUALIFY count(time_text) OVER whole = count(datetime) OVER whole
    AND max(gap) OVER whole - min(gap) OVER whole < 3600e6

-- One row per report line and gas, with cells found by column name.
WITH headers AS (
    SELECT report_id, min(line_no) AS header_line,
           string_split(arg_min(line_text, line_no), ',') AS names
    FROM report_lines GROUP BY report_id
), gases AS (
    SELECT DISTINCT report_id, name[:-6] AS gas
    FROM (SELECT report_id, unnest(names) AS name FROM headers)
    WHERE ends_with(name, '_flux')
), lines AS (
    SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY line_no) AS row_no,
           names, string_split(line_text, ',') AS cells
    FROM report_lines JOIN headers USING (report_id)
    WHERE line_no > header_line AND line_text <> ''
), typed AS (
    SELECT *,
           list_transform(cells,
               lambda cell: TRY_CAST(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) AS integers,
           list_transform(cells, lambda cell: TRY_CAST(regexp_extract(lower(cell),
               '^[\t-\r\x85\pZ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity))'
               || '[\t-\r\x85\pZ]*$', 1) AS DOUBLE)) AS numbers
    FROM lines
)
SELECT report_id, row_no, gas,
       integers[list_position(names, 'cycle')] AS cycle,
       integers[list_position(names, 'sample')] AS sample,
       nullif(cells[list_position(names, 'datetime')], '') AS datetime,
       numbers[list_position(names, gas || '_flux')] AS flux,
       numbers[list_position(names, gas || '_flux_blank_avg')] AS flux_blank_avg,
       numbers[list_position(names, gas || '_flux_corrected')] AS flux_corrected,
       numbers[list_position(names, gas || '_flux_corrected_avg')] AS flux_corrected_avg,
       numbers[list_position(names, gas || '_flux_corrected_std')] AS flux_corrected_std,
       numbers[list_position(names, gas || '_flux_corrected_sem')] AS flux_corrected_sem
FROM typed JOIN gases USING (report_id)

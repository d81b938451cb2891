-- The stripped text of every gas cell, and its number if it is one.
SELECT run_id, line_no, row_no, column_no, gas, unit,
       regexp_replace(fields[column_no + 1], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS cell,
       if(lower(cell) SIMILAR TO '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)',
          TRY_CAST(cell AS DOUBLE), NULL) AS value
FROM data_rows JOIN channel_units USING (run_id)

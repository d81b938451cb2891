SELECT report_id, row_no, gas, cycle, sample,
       if(isfinite(COLUMNS('^flux.*')), COLUMNS('^flux.*'), NULL) AS '\0'
FROM report_rows

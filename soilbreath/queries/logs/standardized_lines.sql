SELECT * EXCLUDE (row_no) FROM log_concentrations

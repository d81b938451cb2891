SELECT * EXCLUDE (line_no) FROM log_concentrations

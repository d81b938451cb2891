SELECT * FROM passing_times QUALIFY format_no = min(format_no) OVER (PARTITION BY run_id)

SELECT report_id, gas, row_no, x, y FROM error_bars

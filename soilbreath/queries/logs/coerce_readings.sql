SELECT run_id, line_no, column_no, gas, value FROM gas_cells

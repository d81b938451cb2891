SELECT run_id, header_row FROM header_lines

SELECT report_id, row_no, cycle, gas,
       flux_corrected AS raw, flux_corrected_avg AS avg, flux_corrected_sem AS sem
FROM finite_report_rows

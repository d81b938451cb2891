SELECT run_id, column_no, header_text, gas,
       CASE WHEN contains(header_text, 'ppm') THEN 'ppm'
            WHEN contains(header_text, 'ppb') THEN 'ppb'
            WHEN contains(header_text, 'Conc') THEN 'ppm' END AS unit,
       count(*) OVER (PARTITION BY run_id, gas) > 1 AS duplicate_gas
FROM column_names JOIN gas_headers USING (header_text)

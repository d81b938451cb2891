SELECT header_text, count(DISTINCT run_id) AS n_logs,
       (SELECT min(g.header_text) FROM gas_headers g
        WHERE translate(g.header_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(c.header_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
       ) AS near_match
FROM column_names c
WHERE header_text <> '' AND header_text NOT IN (SELECT header_text FROM gas_headers)
GROUP BY header_text

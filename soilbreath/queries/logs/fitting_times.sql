-- Each text found at the start of a line, with every format that fits it.
SELECT time_text, format_no, CASE format_no
           WHEN 1 THEN try_strptime(time_text, '%d/%m/%Y %H:%M')
           WHEN 2 THEN try_strptime(time_text, '%m/%d/%Y %H:%M')
           WHEN 3 THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S')
           WHEN 4 THEN try_strptime(time_text, '%Y/%m/%d %H:%M:%S')
           WHEN 5 THEN try_strptime(time_text, '%m/%d/%Y %I:%M:%S %p')
       END AS datetime
FROM (
    SELECT time_text, unnest(CASE
        WHEN time_text SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d' THEN [1, 2]
        WHEN time_text SIMILAR TO '\d{4}-\d\d?-\d\d? \d\d?:\d\d:\d\d' THEN [3]
        WHEN time_text SIMILAR TO '\d{4}/\d\d?/\d\d? \d\d?:\d\d:\d\d' THEN [4]
        WHEN time_text SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]' THEN [5]
    END) AS format_no
    FROM (SELECT DISTINCT unnest([leading_text, fields[1]]) AS time_text FROM split_lines)
)
WHERE datetime IS NOT NULL

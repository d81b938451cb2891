WITH marks AS (
    SELECT run_id, line_no, unnest(found) AS mark, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(line_text, '[,\t]') AS found FROM log_lines)
), decisive AS (
    SELECT * FROM marks
    QUALIFY row_number() OVER (PARTITION BY run_id, mark ORDER BY line_no, place) = 51
)
SELECT run_id, first(mark ORDER BY line_no, place) AS separator
FROM (SELECT DISTINCT run_id FROM log_lines) LEFT JOIN decisive USING (run_id)
GROUP BY run_id

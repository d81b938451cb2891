SELECT run_id, seq, datetime, cycle, sample,
       row_number() OVER (PARTITION BY run_id ORDER BY cycle, sample, datetime, seq) AS row_no
FROM discard_settling

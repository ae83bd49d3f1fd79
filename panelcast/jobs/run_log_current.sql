SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1

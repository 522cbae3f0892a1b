SELECT * FROM commission_runs
WHERE NOT run_is_closed OR (run_is_closed AND run_date_closed >= TIMESTAMP '2025-07-03')

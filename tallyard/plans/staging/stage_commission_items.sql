SELECT *, '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM {sound_items}
WHERE run_key::BIGINT IN (SELECT run_key FROM {current_runs})

SELECT run_key, run_ym,
       CASE WHEN NOT run_is_closed THEN 'open'
            WHEN run_is_closed AND run_date_closed >= TIMESTAMP '2025-07-03' THEN 'recently_closed'
            WHEN run_is_closed AND run_date_closed < TIMESTAMP '2025-07-03' THEN 'closed'
            ELSE 'undetermined' END AS status,
       status IN ('open', 'recently_closed') AS is_current,
       (SELECT count(*) FROM commission_items WHERE run_key = run.run_key) AS item_rows,
       (SELECT count(*) FROM referral_payments WHERE run_key = run.run_key) AS referral_rows,
       (SELECT count(*) FROM commission_adjustments WHERE run_key = run.run_key) AS adjustment_rows,
       (SELECT count(*) FROM commission_items
        WHERE run_key = run.run_key AND commission_item_date_added > run_date_closed)
           AS items_after_close
FROM commission_runs run

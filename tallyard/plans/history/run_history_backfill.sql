WITH history (run_key, etl_batch_id, commission) AS (
    SELECT run_key, '20250630050000', commission_item_sales_commission
    FROM {items_a_week_before}
    WHERE run_key::BIGINT NOT IN (SELECT run_key FROM {current_runs})
    UNION ALL
    SELECT run_key, etl_batch_id, commission_item_sales_commission FROM {stage_commission_items}
)
SELECT run_key, etl_batch_id, count(*) AS item_rows, @total(commission) AS sales_commission
FROM history
GROUP BY ALL

WITH earlier AS (
    FROM {items_a_week_before}
    WHERE NOT run_is_closed OR (run_is_closed AND run_date_closed >= TIMESTAMP '2025-06-26')
), later AS (
    SELECT * EXCLUDE (etl_batch_id, extracted_at) FROM {stage_commission_items}
), differing AS (
    (FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier)
), sides (commission_item_id, is_new, old_amount, new_amount) AS (
    SELECT commission_item_id, false, commission_item_sales_commission, NULL FROM earlier
    UNION ALL
    SELECT commission_item_id, true, NULL, commission_item_sales_commission FROM later
)
SELECT commission_item_id,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed'
            ELSE 'removed' END AS change_type,
       count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
       @total(old_amount) AS old_commission, @total(new_amount) AS new_commission
FROM sides SEMI JOIN differing USING (commission_item_id)
GROUP BY commission_item_id

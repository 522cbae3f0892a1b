WITH extracted (query_name, row_id, source_id, run_key) AS (
    SELECT 'commission_items', row_id, commission_item_id::BIGINT, run_key::BIGINT
    FROM {joined_items}
    UNION ALL
    SELECT 'referral_payments', row_id, referral_payment_referral_id::BIGINT, run_key::BIGINT
    FROM {joined_referrals}
    UNION ALL
    SELECT 'adjustment_items', row_id, commission_adjustment_id, run_key FROM {joined_adjustments}
)
SELECT query_name, source_id, run_key, column_name, reason, bad_value
FROM extracted JOIN {offending_values} USING (query_name, row_id)
WHERE run_key IN (SELECT run_key FROM {current_runs})

WITH matches (query_name, run_key, copies) AS (
    SELECT 'commission_items', run_key,
           (SELECT count(*) FROM reps JOIN agencies ON agency_id = rep_agency_id
            WHERE reps.rep_key = item.rep_key)
           * (account_key IN (SELECT account_key FROM accounts))::INT
           * (product_key IN (SELECT product_key FROM products))::INT
    FROM commission_items item
    UNION ALL
    SELECT 'referral_payments', run_key,
           (SELECT count(*) FROM commission_items JOIN reps USING (rep_key)
            WHERE commission_item_id = referral_payment_commission_item_id)
           * (pay_to_agency_key IN (SELECT agency_key FROM agencies))::INT
           * (account_key IN (SELECT account_key FROM accounts))::INT
           * (product_key IN (SELECT product_key FROM products))::INT
    FROM referral_payments
    UNION ALL
    SELECT 'adjustment_items', run_key,
           (agency_key IN (SELECT agency_key FROM agencies))::INT
           * (supplier_key IN (SELECT supplier_key FROM service_suppliers))::INT
           * (commission_adjustment_type_key IN
              (SELECT commission_adjustment_type_key FROM adjustment_types))::INT
    FROM commission_adjustments
), flagged AS (
    SELECT query_name, coalesce(copies, 0) AS copies,
           coalesce(run_key IN (SELECT run_key FROM {current_runs}), false) AS is_current
    FROM matches
), results (query_name, extracted, staged) AS (
    SELECT 'commission_items',
           (SELECT count(*) FROM {joined_items}
            WHERE run_key::BIGINT IN (SELECT run_key FROM {current_runs})),
           (SELECT count(*) FROM {stage_commission_items})
    UNION ALL
    SELECT 'referral_payments', (SELECT count(*) FROM {joined_referrals}),
           (SELECT count(*) FROM {stage_referral_payments})
    UNION ALL
    SELECT 'adjustment_items', (SELECT count(*) FROM {joined_adjustments}),
           (SELECT count(*) FROM {stage_adjustment_items})
)
SELECT query_name,
       count(copies) AS source_rows,
       count(*) FILTER (NOT is_current) AS not_current,
       count(*) FILTER (is_current AND copies = 0) AS unmatched,
       coalesce(sum(copies - 1) FILTER (is_current AND copies > 0), 0)::BIGINT AS extra_rows,
       extracted, extracted - staged AS rejected, staged
FROM results LEFT JOIN flagged USING (query_name)
GROUP BY query_name, extracted, staged

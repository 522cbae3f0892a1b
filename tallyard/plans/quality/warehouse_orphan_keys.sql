WITH used (table_name, column_name, key_value) AS (
    SELECT 'commission_items', name, value::VARCHAR
    FROM commission_items
    UNPIVOT INCLUDE NULLS (value FOR name IN (run_key, account_key, rep_key, product_key))
    UNION ALL
    SELECT 'referral_payments', name, value::VARCHAR
    FROM referral_payments
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        run_key, account_key, product_key, pay_to_agency_key, referral_payment_commission_item_id))
    UNION ALL
    SELECT 'commission_adjustments', name, value::VARCHAR
    FROM commission_adjustments UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('_key$')))
    UNION ALL
    SELECT 'reps', 'rep_agency_id', rep_agency_id FROM reps
), known (column_name, key_value) AS (
    SELECT 'rep_agency_id', agency_id FROM agencies
    UNION ALL SELECT 'run_key', run_key::VARCHAR FROM commission_runs
    UNION ALL SELECT 'account_key', account_key::VARCHAR FROM accounts
    UNION ALL SELECT 'rep_key', rep_key::VARCHAR FROM reps
    UNION ALL SELECT 'product_key', product_key::VARCHAR FROM products
    UNION ALL SELECT 'agency_key', agency_key::VARCHAR FROM agencies
    UNION ALL SELECT 'pay_to_agency_key', agency_key::VARCHAR FROM agencies
    UNION ALL SELECT 'supplier_key', supplier_key::VARCHAR FROM service_suppliers
    UNION ALL SELECT 'commission_adjustment_type_key', commission_adjustment_type_key::VARCHAR
              FROM adjustment_types
    UNION ALL SELECT 'referral_payment_commission_item_id', commission_item_id::VARCHAR
              FROM commission_items
)
SELECT table_name, column_name, key_value, count(*) AS row_count
FROM used ANTI JOIN known USING (column_name, key_value)
GROUP BY ALL

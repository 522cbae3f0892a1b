-- Every text value of the three joined extracts that breaks a staging rule.
WITH texts AS (
    SELECT 'commission_items' AS query_name, row_id::BIGINT AS row_id, column_name, bad_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {joined_items})
    UNPIVOT (bad_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'referral_payments', row_id::BIGINT, column_name, bad_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {joined_referrals})
    UNPIVOT (bad_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'adjustment_items', row_id::BIGINT, column_name, bad_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {joined_adjustments})
    UNPIVOT (bad_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT *, 'too_long' AS reason
FROM texts
WHERE length(bad_value) > CASE
    WHEN column_name = 'run_ym' THEN 7
    WHEN column_name = 'run_month_name' THEN 20
    WHEN suffix(column_name, '_id') THEN 50
    WHEN suffix(column_name, '_name') THEN 255
    WHEN regexp_matches(column_name, '_group$|_number$|_variable_') THEN 100
END
OR (column_name = 'commission_adjustment_type_name' AND length(bad_value) > 100)
UNION ALL
SELECT *, 'not_a_number'
FROM texts
WHERE regexp_matches(column_name, '^commission_adjustment_.*(billed|commission)$')
  AND @is_invalid(bad_value)

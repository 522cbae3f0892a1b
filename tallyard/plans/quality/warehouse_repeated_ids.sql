WITH versions (table_name, id, copies) AS (
    SELECT 'commission_items', commission_item_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM commission_items GROUP BY ALL)
    UNION ALL
    SELECT 'commission_adjustments', commission_adjustment_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM commission_adjustments GROUP BY ALL)
    UNION ALL
    SELECT 'agencies', agency_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM agencies GROUP BY ALL)
    UNION ALL
    SELECT 'accounts', account_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM accounts GROUP BY ALL)
    UNION ALL
    SELECT 'reps', rep_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM reps GROUP BY ALL)
)
SELECT table_name, id, sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM versions
WHERE id IS NOT NULL
GROUP BY table_name, id
HAVING row_count > 1

WITH texts (table_name, column_name, text) AS (
    SELECT 'commission_items', name, text
    FROM commission_items
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS('item_name|note_|variable_')))
    UNION ALL
    SELECT 'commission_adjustments', name, text
    FROM commission_adjustments
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS('billed|_commission$|note')))
    UNION ALL
    SELECT 'accounts', name, text
    FROM accounts
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS('_id|_number|_name')))
    UNION ALL
    SELECT 'reps', name, text
    FROM reps
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS('_id|_name|_group')))
    UNION ALL
    SELECT 'agencies', name, text
    FROM agencies
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS('_id|_name|_group')))
    UNION ALL
    SELECT 'products', name, text
    FROM products
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS('_id|_name')))
)
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) FILTER (text IS NULL) AS null_values,
       count(*) FILTER (regexp_full_match(text, ' *')) AS blank_values,
       count(*) FILTER (regexp_matches(text, '[^[:ascii:]]')) AS non_ascii_values,
       max(length(text))::INT AS max_length,
       max(strlen(text))::INT AS max_bytes,
       count(*) FILTER (length(text) > 50) AS over_50,
       count(*) FILTER (length(text) > 100) AS over_100,
       count(*) FILTER (length(text) > 255) AS over_255
FROM texts
GROUP BY ALL

WITH in_cents AS (
    SELECT *, (gross::DECIMAL(24,2) * 100)::HUGEINT AS g,
           (billed::DECIMAL(24,2) * 100)::HUGEINT AS b
    FROM {rounded_items}
    WHERE product_key IS NOT NULL AND billed > 0 AND gross IS NOT NULL
), rates AS (
    SELECT commission_item_id, product_key,
           ((sign(g) * ((abs(g) * 20000 + b) // (2 * b)))::DECIMAL(30,0) * 0.0001)::DECIMAL(22,4)
               AS paid_rate
    FROM in_cents
), medians AS (
    SELECT product_key, list(paid_rate ORDER BY paid_rate)[(count(*) + 1) // 2] AS median_rate
    FROM rates GROUP BY product_key
)
SELECT *, if(paid_rate < median_rate, 'under', 'over') AS direction
FROM rates JOIN medians USING (product_key)
WHERE abs(paid_rate - median_rate) > 0.05

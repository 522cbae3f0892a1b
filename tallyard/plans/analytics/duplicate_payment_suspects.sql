SELECT account_key, product_key, bill_month, billed AS net_billed,
       count(DISTINCT commission_item_id) AS id_count,
       min(commission_item_id) AS first_item_id, max(commission_item_id) AS last_item_id,
       count(DISTINCT run_key) AS run_count
FROM {rounded_items}
WHERE account_key IS NOT NULL AND product_key IS NOT NULL AND bill_month <> '' AND billed > 0
GROUP BY ALL
HAVING id_count > 1

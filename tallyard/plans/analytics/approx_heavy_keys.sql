SELECT column_name, key_value, count(*) AS estimated_rows
FROM commission_items UNPIVOT (key_value FOR column_name IN (account_key, rep_key, product_key))
GROUP BY ALL
HAVING estimated_rows * 500 >= (SELECT count(*) FROM commission_items)

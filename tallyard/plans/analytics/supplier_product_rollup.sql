SELECT CASE grouping(run_key, supplier_id, product_key)
           WHEN 0 THEN 'product' WHEN 1 THEN 'supplier' WHEN 3 THEN 'run' ELSE 'total' END AS level,
       run_key, supplier_id, product_key, count(*) AS item_rows,
       @total(billed) AS net_billed, @total(gross) AS gross_commission,
       @total(profit) AS gross_profit,
       100 * gross_profit::DOUBLE / nullif(gross_commission, 0)::DOUBLE AS margin_pct
FROM {rounded_items}
GROUP BY ROLLUP (run_key, supplier_id, product_key)
HAVING item_rows > 0

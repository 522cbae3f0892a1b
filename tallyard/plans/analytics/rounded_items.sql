-- Every item with its amounts in cents, its run's month and its product's supplier.
SELECT commission_item_id, run_key, account_key, rep_key, product_key,
       @cents(commission_item_net_billed) AS billed,
       @cents(commission_item_gross_commission) AS gross,
       @cents(commission_item_sales_commission) AS sales,
       @cents(commission_item_gross_profit) AS profit,
       commission_item_date_added AS added,
       trim(commission_item_variable_2471_bill_month, ' ') AS bill_month,
       date_trunc('month', run_first_day_of_month)::DATE AS run_month,
       product_supplier_id AS supplier_id
FROM commission_items
LEFT JOIN commission_runs USING (run_key)
LEFT JOIN products USING (product_key)

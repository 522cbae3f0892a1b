-- The items of all runs with their dimensions and staging values, before validation.
SELECT run_id, run_ym, run_month_name, run_year, run_is_closed,
       run_first_day_of_month, run_last_day_of_month,
       date_trunc('second', run_date_opened) AS run_date_opened,
       date_trunc('second', run_date_closed) AS run_date_closed,
       rep_name AS primary_rep_name, rep_id AS primary_rep_id,
       rep_agency_id AS primary_rep_agency_id, rep_agency_name AS primary_rep_agency_name,
       rep_agency_group AS primary_rep_agency_group,
       NULL::VARCHAR AS referral_agency_key, NULL::VARCHAR AS referral_agency_id,
       NULL::VARCHAR AS referral_agency_name, NULL::VARCHAR AS referral_agency_group,
       account_id, account_number, account_customer_id, account_supplier_id,
       account_supplier_name, account_customer_name,
       product_id, product_name, product_supplier_name, product_supplier_id,
       rep_key::VARCHAR AS rep_key, account_key::VARCHAR AS account_key,
       run_key::VARCHAR AS run_key, account_group_key::VARCHAR AS account_group_key,
       product_key::VARCHAR AS product_key,
       commission_item_id::VARCHAR AS commission_item_id, commission_item_created_from_item_name,
       @money(commission_item_net_billed) AS commission_item_net_billed,
       @money(commission_item_gross_commission) AS commission_item_gross_commission,
       @money(commission_item_sales_commission) AS commission_item_sales_commission,
       @money(commission_item_referral_override) AS commission_item_referral_override,
       @money(commission_item_referral_deduction) AS commission_item_referral_deduction,
       @money(commission_item_gross_profit) AS commission_item_gross_profit,
       @money(commission_item_raw_sales_commission) AS commission_item_raw_sales_commission,
       @rate(commission_item_split_rate) AS commission_item_split_rate,
       @rate(commission_item_sales_commission_rate) AS commission_item_sales_commission_rate,
       commission_item_is_adjusted_rate,
       date_trunc('second', commission_item_date_added) AS commission_item_date_added,
       commission_item_note_for_agents, commission_item_note_for_staff,
       commission_item_variable_2471_bill_month, commission_item_variable_4641_master_supplier,
       row_number() OVER () AS row_id
FROM commission_items
JOIN commission_runs USING (run_key)
JOIN accounts USING (account_key)
JOIN reps USING (rep_key)
JOIN products USING (product_key)
JOIN agencies ON agency_id = rep_agency_id

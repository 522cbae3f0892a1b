-- Referral payments of the selected runs, each with the item it was paid on, in whatever run.
-- The rep is the item's; the run, account and product are the payment's own.
SELECT payment.*,
       item.rep_key AS commission_rep_key,
       commission_item_id, commission_item_created_from_item_name,
       commission_item_net_billed, commission_item_gross_commission,
       commission_item_sales_commission, commission_item_referral_override,
       commission_item_referral_deduction, commission_item_gross_profit,
       commission_item_raw_sales_commission, commission_item_split_rate,
       commission_item_sales_commission_rate, commission_item_is_adjusted_rate,
       commission_item_date_added, commission_item_note_for_agents, commission_item_note_for_staff,
       commission_item_variable_2471_bill_month, commission_item_variable_4641_master_supplier,
       rep_id AS primary_rep_id,
       rep_name AS primary_rep_name,
       rep_agency_id AS primary_rep_agency_id,
       rep_agency_name AS primary_rep_agency_name,
       rep_agency_group AS primary_rep_agency_group,
       agency_key AS referral_agency_key,
       agency_id AS referral_agency_id,
       agency_name AS referral_agency_name,
       agency_group AS referral_agency_group,
       account_id, account_number, account_customer_id, account_customer_name,
       account_supplier_id, account_supplier_name,
       product_id, product_name, product_supplier_name, product_supplier_id,
       run_id, run_ym, run_month_name, run_year, run_is_closed,
       run_first_day_of_month, run_last_day_of_month, run_date_opened, run_date_closed
FROM {referral_payments} payment
JOIN {commission_items} item ON commission_item_id = referral_payment_commission_item_id
JOIN {agencies} payee ON payee.agency_key = payment.pay_to_agency_key
JOIN {reps} seller ON seller.rep_key = item.rep_key
JOIN {accounts} account ON account.account_key = payment.account_key
JOIN {products} product ON product.product_key = payment.product_key
JOIN {commission_runs} run ON run.run_key = payment.run_key
WHERE payment.run_key IN ({selected_runs})

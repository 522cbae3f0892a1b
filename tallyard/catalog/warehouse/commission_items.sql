-- Commission items of the selected runs with their dimensions. The staging layout picks its
-- columns by name. The growing dimensions are joined first, while the rows are still narrow.
SELECT item.*,
       primary_rep_id, primary_rep_name,
       primary_rep_agency_id, primary_rep_agency_name, primary_rep_agency_group,
       account_id, account_number, account_customer_id, account_customer_name,
       account_supplier_id, account_supplier_name,
       product_id, product_name, product_supplier_name, product_supplier_id,
       run_id, run_ym, run_month_name, run_year, run_is_closed,
       run_first_day_of_month, run_last_day_of_month, run_date_opened, run_date_closed,
       -- An item has no referring agency; null texts line its columns up with the referrals'.
       NULLIF('-', '-') AS referral_agency_key,
       NULLIF('-', '-') AS referral_agency_id,
       NULLIF('-', '-') AS referral_agency_name,
       NULLIF('-', '-') AS referral_agency_group
FROM {commission_items} item
-- begin joins by account_key, rep_key
JOIN (
    -- A rep counts once for every agency row that bears its agency's id.
    SELECT rep_key,
           rep_id AS primary_rep_id,
           rep_name AS primary_rep_name,
           rep_agency_id AS primary_rep_agency_id,
           rep_agency_name AS primary_rep_agency_name,
           rep_agency_group AS primary_rep_agency_group
    FROM {reps} JOIN {agencies} ON agency_id = rep_agency_id
) seller ON seller.rep_key = item.rep_key
JOIN {accounts} account ON account.account_key = item.account_key
-- end joins
JOIN {products} product ON product.product_key = item.product_key
JOIN {commission_runs} run ON run.run_key = item.run_key
WHERE item.run_key IN ({selected_runs})

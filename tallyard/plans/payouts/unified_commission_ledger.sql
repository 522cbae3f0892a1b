SELECT 'Item' AS item_type, commission_item_id AS source_id, run_key, run_ym,
       primary_rep_agency_id AS payee_agency_id, account_supplier_id AS supplier_id, account_id,
       commission_item_net_billed AS net_billed,
       commission_item_gross_commission AS gross_commission,
       commission_item_sales_commission AS payable
FROM {stage_commission_items}
UNION ALL
SELECT 'Referral', referral_payment_referral_id, run_key, run_ym, referral_agency_id,
       account_supplier_id, account_id, NULL, NULL, referral_payment_amount
FROM {stage_referral_payments}
UNION ALL
SELECT 'Adjustment', commission_adjustment_id, run_key, run_ym, agency_id, supplier_id, NULL,
       commission_adjustment_net_billed, commission_adjustment_gross_commission,
       commission_adjustment_sales_commission
FROM {stage_adjustment_items}

WITH amounts AS (
    SELECT commission_item_id, run_key,
           coalesce(@cents(commission_item_gross_commission), 0) AS gross,
           coalesce(@cents(commission_item_raw_sales_commission), 0) AS raw_sales,
           coalesce(@cents(commission_item_sales_commission), 0)
               + coalesce(@cents(commission_item_referral_deduction), 0) AS of_rep,
           coalesce(@cents(commission_item_referral_override), 0)
               + coalesce(@cents(commission_item_gross_profit), 0) AS of_broker
    FROM commission_items
), balances (commission_item_id, run_key, amount, stated, shared) AS (
    SELECT commission_item_id, run_key, 'raw_sales_commission', raw_sales, of_rep FROM amounts
    UNION ALL
    SELECT commission_item_id, run_key, 'gross_commission', gross, of_rep + of_broker FROM amounts
)
SELECT *, stated - shared AS difference FROM balances WHERE abs(difference) > 0.02

SELECT commission_item_id,
       @money(commission_item_net_billed) AS net_billed,
       @money(commission_item_gross_commission) AS gross_commission,
       @money(commission_item_sales_commission) AS sales_commission,
       @money(commission_item_referral_override) AS referral_override,
       @money(commission_item_referral_deduction) AS referral_deduction,
       @money(commission_item_gross_profit) AS gross_profit,
       @money(commission_item_raw_sales_commission) AS raw_sales_commission,
       @rate(commission_item_split_rate) AS split_rate,
       @rate(commission_item_sales_commission_rate) AS sales_commission_rate,
       strftime(commission_item_date_added, '%Y-%m-%d %H:%M:%S') AS date_added,
       (len([x FOR x IN amounts IF NOT isnan(x) AND abs(x) > 1e15])
        + len([x FOR x IN rates IF NOT isnan(x) AND abs(x) > 10000.0099]))::INT AS capped_values
FROM (
    SELECT *,
           list_value(*COLUMNS('_(billed|commission|override|deduction|profit)$')) AS amounts,
           [commission_item_split_rate, commission_item_sales_commission_rate] AS rates
    FROM commission_items
)

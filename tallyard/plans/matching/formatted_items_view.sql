SELECT COLUMNS('^run_(ym|is_closed|date_)'),
       COLUMNS('^(primary_rep|referral_agency).*_(name|group)$'),
       account_id AS rpm_account_id, account_number AS rpm_account_number,
       COLUMNS('^account_(.*_name)$') AS 'rpm_\1', product_name AS rpm_product_name,
       commission_item_id AS item_id, commission_item_created_from_item_name AS original_item_name,
       COLUMNS('^commission_item_(net_billed|sales_commission|gross_.*|referral_.*)$') AS '\1',
       commission_item_is_adjusted_rate AS is_adjusted_rate,
       COLUMNS('^commission_item_(s.*_rate)$') AS '\1',
       commission_item_raw_sales_commission AS raw_sales_commission,
       commission_item_date_added AS item_date_added,
       COLUMNS('^commission_item_(note_.*)') AS '\1',
       COLUMNS('^commission_item_variable_\d+_(.*)') AS '\1',
       etl_batch_id, extracted_at,
       concat('ORG1__', left(account_customer_id, 50)) AS rpm_customer_id,
       concat('ORG1__', left(account_supplier_id, 50)) AS rpm_supplier_id,
       concat('ORG1__', left(primary_rep_id, 50)) AS rpm_primary_rep_id,
       concat('ORG1__', left(primary_rep_agency_id, 50)) AS rpm_primary_agency_id,
       concat('ORG1__', left(product_id, 50)) AS rpm_product_id,
       'Item' AS item_type
FROM {stage_commission_items}

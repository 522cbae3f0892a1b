SELECT * EXCLUDE (row_id, sf_company_id, sf_agency_id, sf_supplier_id, sf_rep_id, sf_account_id)
         RENAME (account_id AS rpm_account_id),
       concat('ORG1__', left(account_customer_id, 50)) AS rpm_customer_id,
       concat('ORG1__', left(account_supplier_id, 50)) AS rpm_supplier_id,
       concat('ORG1__', left(primary_rep_id, 50)) AS rpm_primary_rep_id,
       concat('ORG1__', left(primary_rep_agency_id, 50)) AS rpm_primary_agency_id,
       concat('ORG1__', left(product_id, 50)) AS rpm_product_id,
       'Item' AS item_type,
       COLUMNS('^sf_')
FROM {items_with_bare_matches}

SELECT account_id, primary_rep_agency_id, account_record_id,
       regexp_replace(agency_id__c, '^ORG1__', '') AS crm_agency_id,
       count(*) AS item_rows, @total(commission_item_sales_commission) AS sales_commission
FROM {enriched_items_corrected}
JOIN {stage_crm_commission_account} account ON account.id = account_record_id
JOIN {stage_crm_agency} agency ON agency.id = primary_agency__c
WHERE crm_agency_id <> primary_rep_agency_id
GROUP BY ALL

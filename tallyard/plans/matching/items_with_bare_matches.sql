-- Each staged item, numbered, once for every combination of CRM records that equal its bare ids.
SELECT item.*,
       identifier.company_id__c AS sf_company_id, agency.agency_id__c AS sf_agency_id,
       supplier_id__c AS sf_supplier_id, sales_rep_id__c AS sf_rep_id,
       account_id__c AS sf_account_id
FROM (SELECT *, row_number() OVER () AS row_id FROM {stage_commission_items}) item
LEFT JOIN {stage_crm_commission_account} ON account_id__c = account_id
LEFT JOIN {stage_crm_agency_company_identifier} identifier
       ON identifier.company_id__c = account_customer_id
LEFT JOIN {stage_crm_company} company ON company.company_id__c = account_customer_id
LEFT JOIN {stage_crm_agency} agency ON agency.agency_id__c = primary_rep_agency_id
LEFT JOIN {stage_crm_strategist} ON sales_rep_id__c = primary_rep_agency_id
LEFT JOIN {stage_crm_supplier} ON supplier_id__c = account_supplier_id

WITH wanted (object_name, warehouse_id) AS (
    SELECT 'agency', agency_id FROM agencies
    UNION SELECT 'commission_account', account_id FROM accounts
    UNION SELECT 'company', account_customer_id FROM accounts
    UNION SELECT 'strategist', rep_id FROM reps
    UNION SELECT 'supplier', supplier_id FROM service_suppliers
), records (object_name, id, value) AS (
    SELECT 'agency', id, agency_id__c FROM {stage_crm_agency}
    UNION ALL SELECT 'commission_account', id, account_id__c FROM {stage_crm_commission_account}
    UNION ALL SELECT 'company', id, company_id__c FROM {stage_crm_company}
    UNION ALL SELECT 'strategist', id, sales_rep_id__c FROM {stage_crm_strategist}
    UNION ALL SELECT 'supplier', id, supplier_id__c FROM {stage_crm_supplier}
), spellings AS (
    SELECT *, unnest(['', 'ORG1__']) AS prefix FROM wanted WHERE warehouse_id IS NOT NULL
)
SELECT spellings.object_name, warehouse_id, min(id) AS record_id,
       count(id) FILTER (prefix = '') AS bare_matches,
       count(id) FILTER (prefix <> '') AS prefixed_matches
FROM spellings
LEFT JOIN records ON records.object_name = spellings.object_name
                 AND lower(rtrim(value, ' ')) = lower(rtrim(prefix || warehouse_id, ' '))
GROUP BY ALL

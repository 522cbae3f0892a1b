SELECT commission_item_id, run_key, account_id, account_customer_id, primary_rep_id,
       primary_rep_agency_id, commission_item_sales_commission,
       (SELECT min(id) FROM {stage_crm_commission_account}
        WHERE account_id__c = account_id) AS account_record_id,
       (SELECT min(id) FROM {stage_crm_agency_company_identifier}
        WHERE company_id__c = account_customer_id
          AND agency_id__c = primary_rep_agency_id) AS identifier_record_id,
       (SELECT min(id) FROM {stage_crm_agency}
        WHERE agency_id__c = 'ORG1__' || primary_rep_agency_id) AS agency_record_id,
       (SELECT min(id) FROM {stage_crm_supplier}
        WHERE supplier_id__c = 'ORG1__' || account_supplier_id) AS supplier_record_id,
       (SELECT min(id) FROM {stage_crm_strategist}
        WHERE sales_rep_id__c = 'ORG1__' || primary_rep_id) AS rep_record_id,
       (SELECT min(id) FROM {stage_crm_company}
        WHERE company_id__c = 'ORG1__' || account_customer_id) AS company_record_id
FROM {stage_commission_items}

SELECT id,
       record ->> 'Company__c' AS company__c,
       record ->> 'Agency__c' AS agency__c,
       record ->> 'Agency_ID__c' AS agency_id__c,
       record ->> 'Company_ID__c' AS company_id__c,
       '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM {judged_records}
WHERE object_name = 'agency_company_identifier' AND reason IS NULL

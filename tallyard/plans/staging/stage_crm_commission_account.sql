SELECT id,
       record ->> 'Name' AS name,
       record ->> 'Account_ID__c' AS account_id__c,
       record ->> 'Supplier__c' AS supplier__c,
       record ->> 'Primary_Agency__c' AS primary_agency__c,
       record ->> 'Primary_Company__c' AS primary_company__c,
       record ->> 'Full_Account_Number__c' AS full_account_number__c,
       '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM {judged_records}
WHERE object_name = 'commission_account' AND reason IS NULL

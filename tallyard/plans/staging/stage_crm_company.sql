SELECT id,
       record ->> 'Company_ID__c' AS company_id__c,
       '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM {judged_records}
WHERE object_name = 'company' AND reason IS NULL

SELECT id,
       record ->> 'Sales_Rep_ID__c' AS sales_rep_id__c,
       record ->> 'Agency_Id__c' AS agency_id__c,
       '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM {judged_records}
WHERE object_name = 'strategist' AND reason IS NULL

SELECT id,
       record ->> 'Name' AS name,
       record ->> 'Agency_ID__c' AS agency_id__c,
       record ->> 'RPM_Agency_Name__c' AS rpm_agency_name__c,
       '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM {judged_records}
WHERE object_name = 'agency' AND reason IS NULL

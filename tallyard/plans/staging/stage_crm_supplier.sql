SELECT id,
       record ->> 'Supplier_ID__c' AS supplier_id__c,
       '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM {judged_records}
WHERE object_name = 'supplier' AND reason IS NULL

SELECT id, record ->> 'Account_ID__c' AS account_id__c, flat.value AS supplier__r,
       record ->> '$.Supplier__r.Name' AS supplier_name,
       number_value::DECIMAL(18,2) AS monthly_billed__c,
       '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM {parsed_records}
JOIN (FROM {crm_normalize_by_name} WHERE field = 'Monthly_Billed__c') USING (record_seq)
LEFT JOIN (SELECT record_seq, value FROM {crm_flatten_records} WHERE field = 'Supplier__r') flat
     USING (record_seq)
WHERE object_name = 'commission_account' AND NOT is_deleted
  AND number_value >= 100 AND (record ->> 'Primary_Agency__c') IS NOT NULL
  AND length(id) <= 18
  AND coalesce(length(account_id__c), 0) <= 50 AND coalesce(length(supplier_name), 0) <= 255
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq) = 1

SELECT id,
       record ->> 'Name' AS name,
       record ->> 'ParentId' AS parentid,
       record ->> 'Division__c' AS division__c,
       @wall_clock(modified) AS systemmodstamp,
       '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM (SELECT *, record ->> 'SystemModstamp' AS modified FROM {judged_records})
WHERE object_name = 'account' AND reason IS NULL

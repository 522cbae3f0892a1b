WITH texts AS (
    SELECT record_seq, object_name,
           if(json_type(record, '$.CreatedDate') = 'VARCHAR', record ->> 'CreatedDate', NULL)
               AS created,
           if(json_type(record, '$.SystemModstamp') = 'VARCHAR', record ->> 'SystemModstamp', NULL)
               AS modified
    FROM {parsed_records}
    WHERE record IS NOT NULL
)
SELECT record_seq, object_name,
       if(contains(created, 'T'), (@wall_clock(created))::VARCHAR, created) AS created_text,
       if(contains(modified, 'T'), (@wall_clock(modified))::VARCHAR, modified) AS modified_text,
       @wall_clock(created) AS created_at,
       @wall_clock(modified) AS modified_at
FROM texts

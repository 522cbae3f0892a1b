-- Every CRM record with its payload as JSON, which is null unless it is a well-formed object.
SELECT *, record ->> 'Id' AS id,
       CASE WHEN json_type(record, '$.IsDeleted') = 'BOOLEAN'
            THEN (record ->> 'IsDeleted')::BOOLEAN END AS is_deleted
FROM (
    SELECT record_seq, object_name, payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]')
                THEN payload END::JSON AS record
    FROM crm_records
)

-- The top-level members of the readable CRM records.
SELECT record_seq, object_name, is_deleted, field, record -> field AS value,
       record ->> field AS text, json_type(record, '/' || field) AS type
FROM (SELECT *, unnest(json_keys(record)) AS field FROM {parsed_records})

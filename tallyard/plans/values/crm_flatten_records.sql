SELECT record_seq, object_name, field,
       CASE WHEN type <> 'OBJECT' THEN text
            WHEN json_type(value, '$.records') = 'ARRAY'
            THEN json_array_length(value, '$.records') || ' records'
            ELSE nullif(json_merge_patch(value, '{"attributes": null}')::VARCHAR, '{}')
       END AS value
FROM {record_members}
WHERE field <> 'attributes'

WITH objects AS (
    SELECT object_name, count(*) AS records, min(record_seq) AS first_seq
    FROM {parsed_records} WHERE NOT is_deleted GROUP BY ALL
)
SELECT object_name, field,
       bool_or(record_seq = first_seq) AS in_first_record,
       records - count(*) AS absent,
       count(*) FILTER (type = 'NULL') AS null_values,
       count(*) FILTER (type = 'VARCHAR') AS text_values,
       count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
       count(*) FILTER (type = 'BOOLEAN') AS boolean_values,
       count(*) FILTER (type IN ('OBJECT', 'ARRAY')) AS nested_values
FROM {record_members} JOIN objects USING (object_name)
WHERE NOT is_deleted AND field <> 'attributes'
GROUP BY object_name, field, records

WITH versions AS (
    FROM {parsed_records} JOIN {crm_normalize_timestamps} USING (record_seq, object_name)
    WHERE json_type(record, '$.Id') = 'VARCHAR' AND is_deleted IS NOT NULL
), staged AS (
    FROM versions WHERE record_seq IN (SELECT record_seq FROM {judged_records} WHERE reason IS NULL)
), newest AS (
    SELECT DISTINCT ON (object_name, id) *
    FROM versions ORDER BY modified_at DESC NULLS LAST, record_seq DESC
)
SELECT object_name, id,
       staged.record_seq AS staged_seq, staged.modified_at AS staged_modified_at,
       newest.record_seq AS newest_seq, newest.modified_at AS newest_modified_at,
       if(newest.is_deleted, 'deleted', 'changed') AS problem
FROM staged JOIN newest USING (object_name, id)
WHERE newest.payload <> staged.payload

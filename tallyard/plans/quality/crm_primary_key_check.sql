SELECT object_name, id, count(*) AS records, count(DISTINCT payload) AS versions,
       min(record_seq) AS first_seq, max(record_seq) AS last_seq,
       CASE WHEN id IS NULL THEN 'null_key' WHEN versions > 1 THEN 'conflict' ELSE 'copies' END
           AS problem
FROM {parsed_records}
WHERE NOT is_deleted
GROUP BY object_name, id
HAVING id IS NULL OR records > 1

WITH RECURSIVE placed (id, root_id, depth, status) AS (
    SELECT id, id, 0, if(parentid IS NULL, 'rooted', 'orphaned')
    FROM {catalog_added_object}
    WHERE parentid IS NULL OR parentid NOT IN (SELECT id FROM {catalog_added_object})
    UNION ALL
    SELECT child.id, root_id, depth + 1, status
    FROM placed JOIN {catalog_added_object} child ON child.parentid = placed.id
)
SELECT id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size,
       coalesce(status, 'loop') AS status
FROM {catalog_added_object} LEFT JOIN placed USING (id)

WITH completed AS (
    SELECT batch_id, source, query_name, coalesce(rows_queried, 0) AS rows_queried
    FROM (SELECT batch_id FROM {metrics_documents} WHERE document IS NOT NULL)
    CROSS JOIN (SELECT DISTINCT source, query_name FROM {load_metrics_history})
    LEFT JOIN {load_metrics_history} USING (batch_id, source, query_name)
)
SELECT later.batch_id, later.source, later.query_name, later.rows_queried,
       earlier.batch_id AS previous_batch_id, earlier.rows_queried AS previous_rows,
       100 * (earlier.rows_queried - later.rows_queried) / earlier.rows_queried AS drop_pct
FROM completed later
ASOF JOIN (FROM {load_metrics_history} WHERE rows_queried > 0) earlier
       ON earlier.source = later.source AND earlier.query_name = later.query_name
      AND earlier.batch_id < later.batch_id
WHERE drop_pct >= 50

WITH latest AS (
    SELECT batch_id FROM (FROM {metrics_documents} ORDER BY batch_id DESC LIMIT 1)
    WHERE document IS NOT NULL
), lines AS (
    FROM {load_metrics_history} SEMI JOIN latest USING (batch_id)
), levels AS (
    SELECT batch_id, 'query' AS level, source, query_name, rows_queried, rows_inserted FROM lines
    UNION ALL
    SELECT batch_id, 'source', source, NULL, sum(rows_queried)::BIGINT, sum(rows_inserted)::BIGINT
    FROM lines GROUP BY batch_id, source
    UNION ALL
    SELECT batch_id, 'total', NULL, NULL,
           coalesce(sum(rows_queried), 0)::BIGINT, coalesce(sum(rows_inserted), 0)::BIGINT
    FROM latest LEFT JOIN lines USING (batch_id) GROUP BY batch_id
)
SELECT *, if(rows_queried > 0, 100 * rows_inserted / rows_queried, 0) AS success_rate FROM levels

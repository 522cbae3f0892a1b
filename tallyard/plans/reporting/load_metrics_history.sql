WITH sources AS (
    SELECT *, unnest(json_keys(document, '$.sources')) AS source FROM {metrics_documents}
), queries AS (
    SELECT *, unnest(json_keys(document -> 'sources' -> source)) AS query_name FROM sources
), counted AS (
    SELECT *, document -> 'sources' -> source -> query_name AS counts FROM queries
)
SELECT batch_id, source, query_name, document ->> 'timestamp' AS metrics_timestamp,
       coalesce((counts ->> 'rows_queried')::BIGINT, 0) AS rows_queried,
       coalesce((counts ->> 'rows_inserted')::BIGINT, 0) AS rows_inserted,
       rows_queried - rows_inserted AS rows_lost,
       if(rows_queried > 0, 100 * rows_inserted / rows_queried, 0) AS success_rate
FROM counted

WITH timed AS (
    SELECT *, status = 'succeeded' AS is_success,
           epoch(end_time - start_time) AS seconds,
           epoch(start_time - lag(start_time)
                 OVER (PARTITION BY status ORDER BY start_time, execution_id)) AS wait
    FROM load_history
)
SELECT date_trunc('month', start_time)::DATE AS month_start,
       count(*) AS executions,
       count(*) FILTER (is_success) AS succeeded,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status NOT IN ('succeeded', 'failed')) AS unfinished,
       avg(seconds) FILTER (is_success) AS mean_seconds,
       max(seconds) FILTER (is_success) AS max_seconds,
       max(wait) FILTER (is_success) AS longest_wait_seconds
FROM timed
GROUP BY ALL

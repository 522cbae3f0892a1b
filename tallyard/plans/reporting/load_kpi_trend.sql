SELECT *,
       CASE WHEN current_volume > average_volume THEN 'increasing'
            WHEN current_volume <= average_volume THEN 'decreasing' END AS volume_trend,
       100 * (current_volume - average_volume) / nullif(average_volume, 0) AS volume_change_pct
FROM (
    SELECT * EXCLUDE (metrics_timestamp),
           sum(current_volume) OVER earlier / count(*) OVER earlier AS average_volume
    FROM {load_key_figures}
    WINDOW earlier AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)

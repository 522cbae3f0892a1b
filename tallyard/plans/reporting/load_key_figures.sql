WITH counts AS (
    SELECT batch_id, document ->> 'timestamp' AS metrics_timestamp,
           document -> '$.sources.redshift' AS warehouse,
           coalesce((warehouse ->> '$.commission_items.rows_queried')::BIGINT, 0) AS volume,
           coalesce((warehouse ->> '$.commission_items.rows_inserted')::BIGINT, 0) AS staged,
           coalesce((warehouse ->> '$.referral_payments.rows_queried')::BIGINT, 0) AS referrals,
           coalesce((warehouse ->> '$.adjustment_items.rows_queried')::BIGINT, 0) AS adjustments
    FROM {metrics_documents}
    WHERE document IS NOT NULL
)
SELECT batch_id, metrics_timestamp, volume AS current_volume,
       if(volume > 0, 100 * staged / volume, 0) AS quality_score,
       if(volume > 0, 100 * referrals / volume, 0) AS referral_ratio,
       if(volume > 0, 100 * adjustments / volume, 0) AS adjustment_ratio,
       CASE WHEN volume > 0 AND 100 * staged >= 99 * volume THEN 'Excellent'
            WHEN volume > 0 AND 100 * staged >= 95 * volume THEN 'Good'
            ELSE 'Needs Attention' END AS health
FROM counts

SELECT *, @typed(raw_text) AS amount,
       CASE WHEN @is_missing(raw_text) THEN 'missing'
            WHEN @is_invalid(raw_text) THEN 'invalid'
            WHEN abs(TRY_CAST(raw_text AS DOUBLE)) >= 1e15 THEN 'capped'
            ELSE 'ok' END AS outcome
FROM (
    SELECT commission_adjustment_id,
           unnest(['net_billed', 'gross_commission', 'sales_commission']) AS field,
           unnest([commission_adjustment_net_billed, commission_adjustment_gross_commission,
                   commission_adjustment_sales_commission]) AS raw_text
    FROM commission_adjustments
)

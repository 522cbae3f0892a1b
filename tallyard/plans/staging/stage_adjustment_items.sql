SELECT * EXCLUDE (row_id) REPLACE (
           date_trunc('second', run_date_opened) AS run_date_opened,
           date_trunc('second', run_date_closed) AS run_date_closed,
           commission_adjustment_id::VARCHAR AS commission_adjustment_id,
           run_key::VARCHAR AS run_key,
           supplier_key::VARCHAR AS supplier_key,
           agency_key::VARCHAR AS agency_key,
           commission_adjustment_type_key::VARCHAR AS commission_adjustment_type_key,
           @typed(commission_adjustment_net_billed) AS commission_adjustment_net_billed,
           @typed(commission_adjustment_gross_commission) AS commission_adjustment_gross_commission,
           @typed(commission_adjustment_sales_commission) AS commission_adjustment_sales_commission,
           date_trunc('second', commission_adjustment_last_modified)
               AS commission_adjustment_last_modified
       ),
       '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM {joined_adjustments}
WHERE row_id NOT IN (SELECT row_id FROM {offending_values} WHERE query_name = 'adjustment_items')

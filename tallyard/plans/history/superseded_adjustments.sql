WITH superseded AS (
    SELECT *, @typed(commission_adjustment_sales_commission) AS commission
    FROM commission_adjustments
    QUALIFY row_number() OVER (
        PARTITION BY commission_adjustment_id
        ORDER BY commission_adjustment_last_modified DESC, commission DESC, run_key DESC,
                 agency_key DESC, supplier_key DESC, commission_adjustment_note DESC,
                 commission_adjustment_type_key DESC, commission_adjustment_net_billed DESC,
                 commission_adjustment_gross_commission DESC,
                 commission_adjustment_sales_commission DESC) > 1
), staged AS (
    SELECT run_key, agency_key, if(abs(commission) < 999999999999999.99, commission, NULL) AS paid
    FROM superseded
    JOIN commission_runs USING (run_key)
    JOIN agencies USING (agency_key)
    JOIN service_suppliers USING (supplier_key)
    JOIN adjustment_types USING (commission_adjustment_type_key)
    WHERE (length(run_ym) > 7 OR length(run_month_name) > 20
           OR greatest(length(run_id), length(agency_id), length(supplier_id)) > 50
           OR greatest(length(agency_group), length(commission_adjustment_type_name)) > 100
           OR greatest(length(agency_name), length(supplier_name)) > 255
           OR @is_invalid(commission_adjustment_net_billed)
           OR @is_invalid(commission_adjustment_gross_commission)
           OR @is_invalid(commission_adjustment_sales_commission)) IS NOT TRUE
)
SELECT run_key, agency_key, count(*) AS superseded_rows, @total(paid) AS superseded_commission
FROM staged
GROUP BY ALL

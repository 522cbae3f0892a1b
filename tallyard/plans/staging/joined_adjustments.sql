-- The current adjustments with their dimensions, as the warehouse holds them.
SELECT run_id, run_ym, run_month_name, run_year, run_is_closed,
       run_first_day_of_month, run_last_day_of_month, run_date_opened, run_date_closed,
       agency_id, agency_name, agency_group, supplier_id, supplier_name,
       commission_adjustments.* EXCLUDE (commission_adjustment_type_key),
       commission_adjustment_type_key, commission_adjustment_type_name,
       row_number() OVER () AS row_id
FROM commission_adjustments
JOIN {current_runs} USING (run_key)
JOIN agencies USING (agency_key)
JOIN service_suppliers USING (supplier_key)
JOIN adjustment_types USING (commission_adjustment_type_key)

-- Manual adjustments of the selected runs with their dimensions. Every version of an id stays.
SELECT *
FROM {commission_adjustments}
JOIN {agencies} USING (agency_key)
JOIN {service_suppliers} USING (supplier_key)
JOIN {adjustment_types} USING (commission_adjustment_type_key)
JOIN {commission_runs} USING (run_key)
WHERE run_key IN ({selected_runs})

-- The items of all runs that pass validation, without lineage.
SELECT * EXCLUDE (row_id)
FROM {joined_items}
WHERE row_id NOT IN (SELECT row_id FROM {offending_values} WHERE query_name = 'commission_items')

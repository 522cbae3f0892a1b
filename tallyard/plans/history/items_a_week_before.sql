-- The sound items of all runs that were known when the load of 30 June started.
SELECT * FROM {sound_items}
WHERE coalesce(commission_item_date_added < TIMESTAMP '2025-06-30 05:00:00', true)

WITH links AS (
    SELECT run_key, replace(name, '_record_id', '') AS link, record_id,
           if(record_id IS NULL, commission_item_sales_commission, NULL) AS lost_commission,
           if(record_id IS NULL, account_id, NULL) AS lost_account
    FROM {enriched_items_corrected}
    UNPIVOT INCLUDE NULLS (record_id FOR name IN (COLUMNS('_record_id$')))
)
SELECT run_key, link, count(*) AS item_rows, count(record_id) AS matched_rows,
       100 * count(record_id) / count(*) AS match_rate,
       @total(lost_commission) AS unmatched_commission,
       count(DISTINCT lost_account) AS unmatched_accounts
FROM links
GROUP BY run_key, link

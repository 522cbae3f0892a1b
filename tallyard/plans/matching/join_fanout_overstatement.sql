WITH items AS (
    SELECT row_id, run_key, primary_rep_agency_id, commission_item_sales_commission AS once,
           count(*) AS copies, sum(commission_item_sales_commission) AS shown
    FROM {items_with_bare_matches}
    GROUP BY ALL
)
SELECT run_key, primary_rep_agency_id,
       count(*) AS staged_rows, sum(copies)::BIGINT AS view_rows,
       count(*) FILTER (copies > 1) AS multiplied_rows, max(copies) AS max_copies,
       @total(once) AS staged_commission, @total(shown) AS view_commission,
       view_commission - staged_commission AS overstatement
FROM items
GROUP BY run_key, primary_rep_agency_id

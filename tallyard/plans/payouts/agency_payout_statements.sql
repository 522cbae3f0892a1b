WITH lines AS (
    SELECT *, if(abs(payable) < 999999999999999.99, payable, NULL) AS due
    FROM {unified_commission_ledger}
)
SELECT run_key, payee_agency_id, run_ym,
       count(*) AS line_count, count(*) - count(due) AS held_lines,
       coalesce(sum(due) FILTER (item_type = 'Item'), 0) AS item_commission,
       coalesce(sum(due) FILTER (item_type = 'Referral'), 0) AS referral_income,
       coalesce(sum(due) FILTER (item_type = 'Adjustment'), 0) AS adjustments,
       @total(due) AS total_payable
FROM lines
GROUP BY ALL

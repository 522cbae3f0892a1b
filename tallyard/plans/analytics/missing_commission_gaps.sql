WITH paid AS (
    SELECT account_key, product_key, run_month, @total(gross) AS commission,
           lead(run_month) OVER (PARTITION BY account_key, product_key ORDER BY run_month)
               AS resumed
    FROM {rounded_items}
    WHERE account_key IS NOT NULL AND product_key IS NOT NULL AND run_month IS NOT NULL
    GROUP BY account_key, product_key, run_month
)
SELECT account_key, product_key,
       (run_month + INTERVAL 1 MONTH)::DATE AS gap_start,
       (resumed - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', run_month, resumed) - 1)::INT AS months_missing,
       commission AS last_commission
FROM paid
WHERE months_missing > 0

SELECT *,
       (rank() OVER (PARTITION BY run_key ORDER BY sales_commission DESC))::INT AS rep_rank,
       100 * sales_commission::DOUBLE
           / nullif(sum(sales_commission) OVER (PARTITION BY run_key), 0)::DOUBLE AS share_pct
FROM (
    SELECT run_key, rep_key, rep_name, @total(sales) AS sales_commission
    FROM {rounded_items} JOIN reps USING (rep_key)
    WHERE run_key IS NOT NULL
    GROUP BY ALL
)
QUALIFY rep_rank <= 10

WITH active AS (
    SELECT account_key, run_month, @total(gross) AS commission
    FROM {rounded_items}
    WHERE account_key IS NOT NULL AND run_month IS NOT NULL
    GROUP BY ALL
), following AS (
    SELECT account_key, (run_month + INTERVAL 1 MONTH)::DATE AS run_month, commission AS previous
    FROM active
    WHERE active.run_month < (SELECT max(run_month) FROM active)
)
SELECT account_key, run_month AS month_start,
       coalesce(commission, 0) AS gross_commission, coalesce(previous, 0) AS previous_commission,
       sum(coalesce(commission, 0))
           OVER (PARTITION BY account_key, year(run_month) ORDER BY run_month) AS year_to_date,
       CASE WHEN commission IS NULL THEN 'lost'
            WHEN run_month = min(run_month) OVER (PARTITION BY account_key) THEN 'new'
            WHEN previous IS NULL THEN 'returned'
            WHEN commission > previous THEN 'up'
            WHEN commission < previous THEN 'down'
            ELSE 'flat' END AS movement
FROM active FULL JOIN following USING (account_key, run_month)

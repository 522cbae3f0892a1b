WITH billed_in AS (
    SELECT *, CASE
        WHEN regexp_full_match(bill_month, '\d{4}-\d\d') THEN bill_month
        WHEN regexp_full_match(bill_month, '\d\d/\d{4}')
        THEN bill_month[4:] || '-' || bill_month[:2]
        WHEN regexp_full_match(bill_month, '\d{6}')
        THEN bill_month[:4] || '-' || bill_month[5:]
    END AS iso_month
    FROM {rounded_items}
)
SELECT account_supplier_id AS supplier_id,
       date_diff('month', TRY_CAST(iso_month || '-01' AS DATE), run_month)::INT AS lag_months,
       count(*) AS item_rows, @total(gross) AS gross_commission
FROM billed_in LEFT JOIN accounts USING (account_key)
GROUP BY ALL

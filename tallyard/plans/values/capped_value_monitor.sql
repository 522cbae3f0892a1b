WITH numbers AS (
    SELECT 'commission_items' AS table_name, column_name, value
    FROM commission_items UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        COLUMNS('_(billed|commission|override|deduction|profit|split_rate|commission_rate)$')))
    UNION ALL
    SELECT 'referral_payments', 'referral_payment_amount', referral_payment_amount::DOUBLE
    FROM referral_payments
), sized AS (
    SELECT *, suffix(column_name, 'rate') AS is_rate, if(isnan(value), 0, abs(value)) AS size
    FROM numbers
)
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_values,
       count(*) FILTER (isnan(value)) AS nan_values,
       count(*) FILTER (if(is_rate, size > 9999.9999, size >= 1e15)) AS oversized,
       count(*) FILTER (if(is_rate, size > 10000.0099, size > 1e15)) AS capped
FROM sized
GROUP BY ALL

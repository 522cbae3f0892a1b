SELECT run_key,
       count(*) AS payments,
       count(*) - count(amount) AS null_amounts,
       count(*) FILTER (is_oversized) AS oversized,
       @total(narrowed) AS normalized_total,
       coalesce(sum(narrowed - amount) FILTER (NOT is_oversized), 0) AS rounding_difference
FROM (
    SELECT run_key, referral_payment_amount AS amount, @money(referral_payment_amount) AS narrowed,
           abs(referral_payment_amount) > 999999999999999.99 AS is_oversized
    FROM referral_payments
)
GROUP BY run_key

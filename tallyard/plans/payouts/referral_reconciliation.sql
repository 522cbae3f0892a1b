WITH bookings AS (
    SELECT commission_item_id, count(*) AS items,
           sum(coalesce(@cents(commission_item_referral_override), 0)
               + coalesce(@cents(commission_item_referral_deduction), 0)) AS owed
    FROM commission_items GROUP BY ALL
), transfers AS (
    SELECT referral_payment_commission_item_id AS commission_item_id, count(*) AS payments,
           sum(@cents(referral_payment_amount)) AS sent
    FROM referral_payments GROUP BY ALL
)
SELECT commission_item_id,
       coalesce(items, 0) AS item_rows, coalesce(payments, 0) AS payment_rows,
       coalesce(owed, 0) AS booked, coalesce(sent, 0) AS paid, paid - booked AS difference,
       CASE WHEN items IS NULL THEN 'unknown_item' WHEN payments IS NULL THEN 'unpaid'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS status
FROM bookings FULL JOIN transfers USING (commission_item_id)
WHERE items IS NULL OR abs(difference) > 0.01

WITH flows AS (
    SELECT rep_agency_id AS from_agency_id, agency_id AS to_agency_id, count(*) AS payments,
           coalesce(sum(@cents(referral_payment_amount)), 0) AS amount
    FROM referral_payments
    JOIN (SELECT commission_item_id, min(rep_key) AS seller FROM commission_items GROUP BY ALL)
      ON commission_item_id = referral_payment_commission_item_id
    JOIN reps ON reps.rep_key = seller
    JOIN agencies ON agency_key = pay_to_agency_key
    WHERE rep_agency_id IS NOT NULL AND agency_id IS NOT NULL
    GROUP BY ALL
)
SELECT there.*, there.amount - coalesce(back.amount, 0) AS net_amount
FROM flows there
LEFT JOIN flows back
       ON back.from_agency_id = there.to_agency_id AND back.to_agency_id = there.from_agency_id

SELECT * EXCLUDE (row_id),
       '20250707050000' AS etl_batch_id, TIMESTAMP '2025-07-07 05:00:00' AS extracted_at
FROM {joined_referrals}
WHERE row_id NOT IN (SELECT row_id FROM {offending_values} WHERE query_name = 'referral_payments')

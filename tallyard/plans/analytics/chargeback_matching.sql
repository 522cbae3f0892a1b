SELECT back.commission_item_id AS chargeback_id, back.account_key, back.billed AS net_billed,
       original.commission_item_id AS original_id,
       (back.added::DATE - original.added::DATE)::INT AS days_later
FROM (SELECT *, row_number() OVER () AS row_id FROM {rounded_items} WHERE billed < 0) back
LEFT JOIN {rounded_items} original
       ON original.account_key = back.account_key AND original.product_key = back.product_key
      AND original.billed = -back.billed AND original.added <= back.added
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY original.added DESC, original.commission_item_id DESC) = 1

-- Online rows with normalised coupon text fields and the first quarantine reason, else 'ok'.
WITH n AS (
  SELECT *,
    CASE WHEN regexp_replace(coupon_id, '^\s+|\s+$', '', 'g') = ''
           OR lower(regexp_replace(coupon_id, '^\s+|\s+$', '', 'g')) = 'null' THEN NULL
         WHEN lower(regexp_replace(coupon_id, '^\s+|\s+$', '', 'g')) = 'fixed' THEN 'fixed'
         ELSE regexp_replace(coupon_id, '^\s+|\s+$', '', 'g') END AS c,
    CASE WHEN regexp_replace(discount_rate, '^\s+|\s+$', '', 'g') = ''
           OR lower(regexp_replace(discount_rate, '^\s+|\s+$', '', 'g')) = 'null' THEN NULL
         WHEN lower(regexp_replace(discount_rate, '^\s+|\s+$', '', 'g')) = 'fixed' THEN 'fixed'
         ELSE regexp_replace(discount_rate, '^\s+|\s+$', '', 'g') END AS t
  FROM online_log
)
SELECT user_id, merchant_id, action, c AS coupon_id, t AS discount_rate, date_received, date, logged_at,
  CASE
    WHEN action IS NULL OR action NOT IN (0, 1, 2) THEN 'bad_action'
    WHEN action = 2 AND c IS NULL THEN 'receive_without_coupon'
    WHEN date_received IS NOT NULL AND c IS NULL THEN 'receipt_without_coupon'
    WHEN c IS NOT NULL AND t IS NULL THEN 'coupon_without_terms'
    WHEN date < date_received THEN 'used_before_receipt'
    WHEN action = 0 AND c IS NOT NULL THEN 'click_with_coupon'
    ELSE 'ok'
  END AS status
FROM n

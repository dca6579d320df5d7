-- Every coupon receipt with the history known before its day.
WITH receipts AS (
  SELECT user_id, merchant_id, coupon_id, date_received, date
  FROM offline_log WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL
), k AS (SELECT DISTINCT * FROM receipts)
SELECT k.*,
  CASE WHEN k.date IS NULL THEN 0 WHEN date_diff('day', k.date_received, k.date) <= 15 THEN 1 ELSE -1 END AS label,
  (SELECT count(*) FROM receipts r WHERE r.user_id = k.user_id AND r.date_received < k.date_received) AS user_receipts,
  (SELECT count(*) FROM receipts r WHERE r.user_id = k.user_id AND r.date_received < k.date_received AND r.date < k.date_received) AS user_redeemed,
  (SELECT count(*) FROM receipts r WHERE r.merchant_id = k.merchant_id AND r.date_received < k.date_received) AS merchant_receipts,
  (SELECT count(*) FROM receipts r WHERE r.merchant_id = k.merchant_id AND r.date_received < k.date_received AND r.date < k.date_received) AS merchant_redeemed,
  (SELECT count(*) FROM receipts r WHERE r.coupon_id = k.coupon_id AND r.date_received < k.date_received) AS coupon_receipts,
  (SELECT count(*) FROM receipts r WHERE r.coupon_id = k.coupon_id AND r.date_received < k.date_received AND r.date < k.date_received) AS coupon_redeemed,
  date_diff('day', (SELECT max(r.date_received) FROM receipts r WHERE r.user_id = k.user_id AND r.date_received < k.date_received), k.date_received) AS user_days_since
FROM k

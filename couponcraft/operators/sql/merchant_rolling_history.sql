WITH h AS (
  SELECT merchant_id, user_id, coupon_id, date_received, date FROM offline_log WHERE coupon_id IS NOT NULL
), days AS (
  SELECT merchant_id, date_received AS day FROM h WHERE date_received IS NOT NULL
  UNION
  SELECT merchant_id, date_received FROM test_log WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL
)
SELECT d.merchant_id, d.day,
  count(h.user_id) AS receipts,
  count(h.user_id) FILTER (WHERE h.date < d.day) AS redeemed,
  count(DISTINCT h.user_id) AS users,
  count(DISTINCT h.coupon_id) AS coupons,
  count(DISTINCT h.user_id) FILTER (WHERE h.date < d.day) AS redeeming_users
FROM days d
LEFT JOIN h ON h.merchant_id = d.merchant_id AND h.date_received BETWEEN d.day - 104 AND d.day - 1
GROUP BY d.merchant_id, d.day

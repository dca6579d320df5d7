WITH p AS (
  SELECT user_id, merchant_id, date, count(*) AS purchases, count(coupon_id) AS with_coupon
  FROM offline_log WHERE date IS NOT NULL GROUP BY ALL
), a AS (
  SELECT user_id, merchant_id, action, coalesce(date, date_received) AS day FROM online_log
)
SELECT p.user_id, p.merchant_id, p.date, p.purchases, p.with_coupon,
  max(a.day) FILTER (WHERE a.merchant_id = p.merchant_id) AS last_day_here,
  max(a.day) AS last_day_anywhere,
  count(*) FILTER (WHERE a.action = 0 AND a.day >= p.date - 15 AND a.merchant_id = p.merchant_id) AS clicks_here,
  count(*) FILTER (WHERE a.action = 2 AND a.day >= p.date - 15 AND a.merchant_id = p.merchant_id) AS receives_here,
  count(*) FILTER (WHERE a.action = 0 AND a.day >= p.date - 15) AS clicks_anywhere,
  count(*) FILTER (WHERE a.action = 2 AND a.day >= p.date - 15) AS receives_anywhere
FROM p LEFT JOIN a ON a.user_id = p.user_id AND a.day < p.date
GROUP BY ALL

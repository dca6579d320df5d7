-- Per split and shop: receipts, unused, redeemed, rate, sales, distinct coupons and shoppers.
WITH f AS (
  SELECT p.split_id, o.*
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
),
a AS (SELECT split_id, merchant_id, count(*) AS n, count(DISTINCT coupon_id) AS c, count(DISTINCT user_id) AS u FROM f GROUP BY ALL),
un AS (SELECT split_id, merchant_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL AND date IS NULL GROUP BY ALL),
r AS (SELECT split_id, merchant_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
s AS (SELECT split_id, merchant_id, count(*) AS n FROM f WHERE date IS NOT NULL GROUP BY ALL)
SELECT a.split_id, a.merchant_id, a.n AS receipts, un.n AS unused, r.n AS redeemed,
  coalesce(r.n, 0) / a.n AS redeem_rate, s.n AS sales, a.c AS coupons, a.u AS users
FROM a LEFT JOIN un USING (split_id, merchant_id) LEFT JOIN r USING (split_id, merchant_id)
  LEFT JOIN s USING (split_id, merchant_id)

-- Per split, shopper and coupon: receipts, unused, redeemed and redemption rate.
WITH f AS (
  SELECT p.split_id, o.*
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL
),
a AS (SELECT split_id, user_id, coupon_id, count(*) AS n FROM f GROUP BY ALL),
u AS (SELECT split_id, user_id, coupon_id, count(*) AS n FROM f WHERE date IS NULL GROUP BY ALL),
r AS (SELECT split_id, user_id, coupon_id, count(*) AS n FROM f WHERE date IS NOT NULL GROUP BY ALL)
SELECT a.split_id, a.user_id, a.coupon_id, a.n AS receipts, u.n AS unused, r.n AS redeemed,
       coalesce(r.n, 0) / a.n AS redeem_rate
FROM a LEFT JOIN u USING (split_id, user_id, coupon_id) LEFT JOIN r USING (split_id, user_id, coupon_id)

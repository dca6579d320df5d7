-- Per split and shopper: receipts, unused, redeemed, redemption rate and distinct coupons.
WITH f AS (
  SELECT p.split_id, o.*
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
),
a AS (SELECT split_id, user_id, count(*) AS n, count(DISTINCT coupon_id) AS c FROM f GROUP BY split_id, user_id),
u AS (SELECT split_id, user_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL AND date IS NULL GROUP BY split_id, user_id),
r AS (SELECT split_id, user_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL AND date IS NOT NULL GROUP BY split_id, user_id)
SELECT a.split_id, a.user_id, a.n AS receipts, u.n AS unused, r.n AS redeemed,
       coalesce(r.n, 0) / a.n AS redeem_rate, a.c AS coupons
FROM a LEFT JOIN u USING (split_id, user_id) LEFT JOIN r USING (split_id, user_id)

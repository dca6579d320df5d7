-- Per split and shopper-shop pair: share of the shopper's and the shop's unused and redeemed coupons.
WITH f AS (
  SELECT p.split_id, o.*
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
),
pairs AS (SELECT DISTINCT split_id, user_id, merchant_id FROM f),
pu AS (SELECT split_id, user_id, merchant_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL AND date IS NULL GROUP BY ALL),
pr AS (SELECT split_id, user_id, merchant_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
uu AS (SELECT split_id, user_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL AND date IS NULL GROUP BY ALL),
ur AS (SELECT split_id, user_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
mu AS (SELECT split_id, merchant_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL AND date IS NULL GROUP BY ALL),
mr AS (SELECT split_id, merchant_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT pairs.split_id, pairs.user_id, pairs.merchant_id,
  pu.n / uu.n AS unused_of_user, pr.n / ur.n AS redeemed_of_user,
  pu.n / mu.n AS unused_of_merchant, pr.n / mr.n AS redeemed_of_merchant
FROM pairs
LEFT JOIN pu USING (split_id, user_id, merchant_id)
LEFT JOIN pr USING (split_id, user_id, merchant_id)
LEFT JOIN uu USING (split_id, user_id)
LEFT JOIN ur USING (split_id, user_id)
LEFT JOIN mu USING (split_id, merchant_id)
LEFT JOIN mr USING (split_id, merchant_id)

-- Per split and shopper-shop pair: distinct shops/coupons of the shopper, shoppers/coupons of the shop, with guards.
WITH f AS (
  SELECT p.split_id, o.*
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
),
pairs AS (SELECT DISTINCT split_id, user_id, merchant_id FROM f),
um AS (SELECT split_id, user_id, count(*) AS n, sum(merchant_id) AS s FROM pairs GROUP BY ALL),
mu AS (SELECT split_id, merchant_id, count(*) AS n, sum(user_id) AS s FROM pairs GROUP BY ALL),
uc AS (SELECT split_id, user_id, count(DISTINCT coupon_id) AS n FROM f GROUP BY ALL),
mc AS (SELECT split_id, merchant_id, count(DISTINCT coupon_id) AS n FROM f GROUP BY ALL)
SELECT pairs.split_id, pairs.user_id, pairs.merchant_id,
  CASE WHEN um.s = pairs.merchant_id THEN um.n END AS user_merchants,
  um.n AS user_merchants_fixed,
  uc.n AS user_coupons,
  CASE WHEN mu.s = pairs.user_id THEN mu.n END AS merchant_users,
  mu.n AS merchant_users_fixed,
  mc.n AS merchant_coupons
FROM pairs
JOIN um USING (split_id, user_id) JOIN mu USING (split_id, merchant_id)
JOIN uc USING (split_id, user_id) JOIN mc USING (split_id, merchant_id)

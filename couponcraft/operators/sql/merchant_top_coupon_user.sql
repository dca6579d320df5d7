-- Per split and shop: most received coupon and most frequent shopper, smallest id on ties.
WITH f AS (
  SELECT p.split_id, o.*
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
),
shops AS (SELECT DISTINCT split_id, merchant_id FROM f),
cc AS (
  SELECT split_id, merchant_id, coupon_id, n,
         row_number() OVER (PARTITION BY split_id, merchant_id ORDER BY n DESC, coupon_id) AS rk
  FROM (SELECT split_id, merchant_id, coupon_id, count(*) AS n FROM f WHERE coupon_id IS NOT NULL GROUP BY ALL)
),
uc AS (
  SELECT split_id, merchant_id, user_id, n,
         row_number() OVER (PARTITION BY split_id, merchant_id ORDER BY n DESC, user_id) AS rk
  FROM (SELECT split_id, merchant_id, user_id, count(*) AS n FROM f GROUP BY ALL)
)
SELECT shops.split_id, shops.merchant_id, cc.coupon_id AS top_coupon, cc.n AS top_coupon_rows,
       uc.user_id AS top_user, uc.n AS top_user_rows
FROM shops
LEFT JOIN cc ON cc.split_id = shops.split_id AND cc.merchant_id = shops.merchant_id AND cc.rk = 1
LEFT JOIN uc ON uc.split_id = shops.split_id AND uc.merchant_id = shops.merchant_id AND uc.rk = 1

-- Per split and distinct receipt key: receipts sharing its shopper, pair, day and shop grains.
WITH f AS (
  SELECT p.split_id, o.*
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
),
k AS (SELECT DISTINCT split_id, user_id, merchant_id, coupon_id, date_received FROM f),
g1 AS (SELECT split_id, user_id, count(*) AS n FROM f GROUP BY ALL),
g2 AS (SELECT split_id, user_id, coupon_id, count(*) AS n FROM f GROUP BY ALL),
g3 AS (SELECT split_id, user_id, merchant_id, count(*) AS n FROM f GROUP BY ALL),
g4 AS (SELECT split_id, user_id, date_received, count(*) AS n FROM f GROUP BY ALL),
g5 AS (SELECT split_id, user_id, coupon_id, date_received, count(*) AS n FROM f GROUP BY ALL),
g6 AS (SELECT split_id, merchant_id, count(*) AS n FROM f GROUP BY ALL),
g7 AS (SELECT split_id, merchant_id, coupon_id, count(*) AS n FROM f GROUP BY ALL)
SELECT k.split_id, k.user_id, k.merchant_id, k.coupon_id, k.date_received,
  g1.n AS user_receipts, g2.n AS user_coupon_receipts, g3.n AS user_merchant_receipts,
  g4.n AS user_day_receipts, g5.n AS user_coupon_day_receipts, g6.n AS merchant_receipts,
  g7.n AS merchant_coupon_receipts
FROM k
JOIN g1 ON g1.split_id = k.split_id AND g1.user_id = k.user_id
JOIN g2 ON g2.split_id = k.split_id AND g2.user_id = k.user_id AND g2.coupon_id IS NOT DISTINCT FROM k.coupon_id
JOIN g3 ON g3.split_id = k.split_id AND g3.user_id = k.user_id AND g3.merchant_id = k.merchant_id
JOIN g4 ON g4.split_id = k.split_id AND g4.user_id = k.user_id AND g4.date_received = k.date_received
JOIN g5 ON g5.split_id = k.split_id AND g5.user_id = k.user_id AND g5.coupon_id IS NOT DISTINCT FROM k.coupon_id
        AND g5.date_received = k.date_received
JOIN g6 ON g6.split_id = k.split_id AND g6.merchant_id = k.merchant_id
JOIN g7 ON g7.split_id = k.split_id AND g7.merchant_id = k.merchant_id AND g7.coupon_id IS NOT DISTINCT FROM k.coupon_id

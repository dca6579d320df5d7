-- Per split and redeemed shop-coupon pair: the shop's redemption share by rows and by distinct coupons.
WITH f AS (
  SELECT p.split_id, o.*
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
),
pairs AS (SELECT DISTINCT split_id, merchant_id, coupon_id FROM f WHERE coupon_id IS NOT NULL AND date IS NOT NULL),
m_all AS (SELECT split_id, merchant_id, count(*) AS n, count(DISTINCT coupon_id) AS c FROM f GROUP BY ALL),
m_red AS (SELECT split_id, merchant_id, count(*) AS n, count(DISTINCT coupon_id) AS c
          FROM f WHERE coupon_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT pairs.split_id, pairs.merchant_id, pairs.coupon_id, m_red.n / m_all.n AS ratio, m_red.c / m_all.c AS ratio_fixed
FROM pairs JOIN m_all USING (split_id, merchant_id) JOIN m_red USING (split_id, merchant_id)

-- Per split and coupon: receipts, redemptions and redemption rate.
WITH f AS (
  SELECT p.split_id, o.*
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL
),
a AS (SELECT split_id, coupon_id, count(*) AS n FROM f GROUP BY ALL),
r AS (SELECT split_id, coupon_id, count(*) AS n FROM f WHERE date IS NOT NULL GROUP BY ALL)
SELECT a.split_id, a.coupon_id, a.n AS receipts, r.n AS redeemed, coalesce(r.n, 0) / a.n AS redeem_rate
FROM a LEFT JOIN r USING (split_id, coupon_id)

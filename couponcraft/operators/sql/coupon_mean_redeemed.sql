-- Per split: mean redemptions per redeemed coupon of each shop, and per redeeming shop of each coupon.
WITH pair AS (
  SELECT p.split_id, o.merchant_id, o.coupon_id, count(*) AS n
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL AND o.date IS NOT NULL
  GROUP BY ALL
)
SELECT split_id, 'merchant' AS kind, merchant_id AS id, avg(n) AS value FROM pair GROUP BY split_id, merchant_id
UNION ALL
SELECT split_id, 'coupon' AS kind, coupon_id AS id, avg(n) AS value FROM pair GROUP BY split_id, coupon_id

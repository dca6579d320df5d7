-- Per split: mean redemptions per redeemed shop of each shopper, and per redeeming shopper of each shop.
WITH pair AS (
  SELECT p.split_id, o.user_id, o.merchant_id, count(*) AS n
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL AND o.date IS NOT NULL
  GROUP BY ALL
)
SELECT split_id, 'user' AS kind, user_id AS id, avg(n) AS value FROM pair GROUP BY split_id, user_id
UNION ALL
SELECT split_id, 'merchant' AS kind, merchant_id AS id, avg(n) AS value FROM pair GROUP BY split_id, merchant_id

-- Per split and redeemed shopper-shop pair: pair redemptions beside the shopper's total.
WITH r AS (
  SELECT p.split_id, o.user_id, o.merchant_id
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL AND o.date IS NOT NULL
),
pair AS (SELECT split_id, user_id, merchant_id, count(*) AS n FROM r GROUP BY ALL),
usr AS (SELECT split_id, user_id, count(*) AS n FROM r GROUP BY ALL)
SELECT pair.split_id, pair.user_id, pair.merchant_id, pair.n AS pair_redeemed, usr.n AS user_redeemed,
       1.0 AS pair_flag, 1.0 AS user_flag
FROM pair JOIN usr USING (split_id, user_id)

-- Per split and shopper: ascending distinct shops with a redemption.
WITH r AS (
  SELECT DISTINCT p.split_id, o.user_id, o.merchant_id
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL AND o.date IS NOT NULL
)
SELECT split_id, user_id, list(merchant_id ORDER BY merchant_id) AS merchants, CAST(count(*) AS INTEGER) AS merchant_count
FROM r GROUP BY split_id, user_id

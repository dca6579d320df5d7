-- Per split and shop: min, max, mean and exact median distance of redeeming shoppers.
WITH r AS (
  SELECT p.split_id, o.merchant_id, o.distance
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL AND o.date IS NOT NULL
)
SELECT split_id, merchant_id, min(distance) AS min_distance, max(distance) AS max_distance,
       avg(distance) AS mean_distance, quantile_cont(distance, 0.5) AS median_distance
FROM r GROUP BY split_id, merchant_id

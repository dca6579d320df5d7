-- Per split and coupon: mean, exact median, min and max days from receipt to redemption.
WITH r AS (
  SELECT p.split_id, o.coupon_id, date_diff('day', o.date_received, o.date) AS delay
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL AND o.date IS NOT NULL
)
SELECT split_id, coupon_id, avg(delay) AS mean_days, quantile_cont(delay, 0.5) AS median_days,
       min(delay) AS min_days, max(delay) AS max_days
FROM r GROUP BY split_id, coupon_id

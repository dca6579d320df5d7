-- Per split, shopper, coupon and receipt day: days since the previous and until the next receipt day of the pair.
WITH k AS (
  SELECT DISTINCT p.split_id, o.user_id, o.coupon_id, o.date_received
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL
)
SELECT a.split_id, a.user_id, a.coupon_id, a.date_received,
  coalesce(min(date_diff('day', b.date_received, a.date_received)) FILTER (WHERE b.date_received < a.date_received), -1) AS gap_before,
  coalesce(min(date_diff('day', a.date_received, b.date_received)) FILTER (WHERE b.date_received > a.date_received), -1) AS gap_after
FROM k a JOIN k b ON a.split_id = b.split_id AND a.user_id = b.user_id AND a.coupon_id = b.coupon_id
GROUP BY a.split_id, a.user_id, a.coupon_id, a.date_received

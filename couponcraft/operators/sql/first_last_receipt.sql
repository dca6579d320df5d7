-- Per split, shopper, coupon and receipt day: distance from the pair's first and last receipt.
WITH k AS (
  SELECT DISTINCT p.split_id, o.user_id, o.coupon_id, o.date_received
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL
),
b AS (SELECT split_id, user_id, coupon_id, min(date_received) AS lo, max(date_received) AS hi FROM k GROUP BY ALL),
j AS (
  SELECT k.*, b.lo, b.hi,
    CAST(strftime(b.lo, '%Y%m%d') AS INTEGER) AS lo_i, CAST(strftime(b.hi, '%Y%m%d') AS INTEGER) AS hi_i,
    CAST(strftime(k.date_received, '%Y%m%d') AS INTEGER) AS d_i
  FROM k JOIN b USING (split_id, user_id, coupon_id)
)
SELECT split_id, user_id, coupon_id, date_received, lo_i AS first_day, hi_i AS last_day,
  hi_i - d_i AS to_last, d_i - lo_i AS from_first,
  date_diff('day', date_received, hi) AS to_last_days, date_diff('day', lo, date_received) AS from_first_days,
  CASE WHEN lo = hi THEN -1 WHEN date_received = hi THEN 0 ELSE 1 END AS is_last,
  CASE WHEN lo = hi THEN -1 WHEN date_received = lo THEN 0 ELSE 1 END AS is_first
FROM j

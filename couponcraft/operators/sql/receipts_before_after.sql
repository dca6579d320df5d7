-- Per split, shopper and receipt day: minus receipts before, receipts that day, receipts after.
WITH f AS (
  SELECT p.split_id, o.user_id, o.date_received
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
),
k AS (SELECT DISTINCT split_id, user_id, date_received FROM f)
SELECT k.split_id, k.user_id, k.date_received,
  -(SELECT count(*) FROM f WHERE f.split_id = k.split_id AND f.user_id = k.user_id AND f.date_received < k.date_received) AS before,
  (SELECT count(*) FROM f WHERE f.split_id = k.split_id AND f.user_id = k.user_id AND f.date_received = k.date_received) AS same_day,
  (SELECT count(*) FROM f WHERE f.split_id = k.split_id AND f.user_id = k.user_id AND f.date_received > k.date_received) AS after
FROM k

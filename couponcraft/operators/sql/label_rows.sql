-- Per split: distinct rows to label (with the 15-day redemption label) or to score.
SELECT DISTINCT p.split_id, o.user_id, o.merchant_id, o.coupon_id, o.date_received, o.date,
  CASE WHEN o.date IS NULL THEN 0
       WHEN date_diff('day', o.date_received, o.date) <= 15 THEN 1
       ELSE -1 END AS label
FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.label_from AND p.label_to
WHERE p.label_source = 'offline_log'
UNION ALL
SELECT DISTINCT p.split_id, t.user_id, t.merchant_id, t.coupon_id, t.date_received,
  CAST(NULL AS DATE) AS date, CAST(NULL AS INTEGER) AS label
FROM test_log t, split_plan p
WHERE p.label_source = 'test_log'

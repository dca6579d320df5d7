-- Per split: shops with at least one redemption and their redemption count.
SELECT p.split_id, o.merchant_id, count(*) AS redeemed
FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
WHERE o.coupon_id IS NOT NULL AND o.date IS NOT NULL
GROUP BY p.split_id, o.merchant_id

-- Of the distinct rows to score: how many have shopper, shop or coupon history in the logs.
WITH t AS (SELECT DISTINCT user_id, merchant_id, coupon_id, date_received FROM test_log),
f AS (
  SELECT t.*,
    t.user_id IN (SELECT user_id FROM offline_log) AS u_off,
    t.user_id IN (SELECT user_id FROM online_log) AS u_on,
    t.merchant_id IN (SELECT merchant_id FROM offline_log) AS m_off,
    t.coupon_id IN (SELECT coupon_id FROM offline_log WHERE coupon_id IS NOT NULL) AS c_off,
    t.coupon_id IN (SELECT coupon_id FROM offline_log WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS c_used
  FROM t
)
SELECT 'rows' AS measure, count(*) AS value FROM f
UNION ALL SELECT 'user_in_offline', count(*) FILTER (WHERE u_off) FROM f
UNION ALL SELECT 'user_in_online', count(*) FILTER (WHERE u_on) FROM f
UNION ALL SELECT 'user_in_neither', count(*) FILTER (WHERE NOT u_off AND NOT u_on) FROM f
UNION ALL SELECT 'merchant_in_offline', count(*) FILTER (WHERE m_off) FROM f
UNION ALL SELECT 'coupon_in_offline', count(*) FILTER (WHERE c_off) FROM f
UNION ALL SELECT 'coupon_redeemed_before', count(*) FILTER (WHERE c_used) FROM f
UNION ALL SELECT 'users', count(DISTINCT user_id) FROM test_log
UNION ALL SELECT 'merchants', count(DISTINCT merchant_id) FROM test_log
UNION ALL SELECT 'coupons', count(DISTINCT coupon_id) FROM test_log

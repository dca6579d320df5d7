WITH r AS (
  SELECT merchant_id, date IS NOT NULL AS used,
    date_diff('day', date_received, coalesce(date, (SELECT max(date) FROM offline_log))) AS days
  FROM offline_log WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL
), u AS (
  SELECT merchant_id, days, count(*) AS used FROM r WHERE used AND days >= 0 GROUP BY ALL
), c AS (
  SELECT u.merchant_id, u.days, u.used, count(*) AS at_risk
  FROM u JOIN r ON r.merchant_id = u.merchant_id AND r.days >= u.days GROUP BY ALL
)
SELECT merchant_id, days::INT AS days, used, at_risk,
  1 - product(1 - used / at_risk) OVER (PARTITION BY merchant_id ORDER BY days) AS used_share
FROM c

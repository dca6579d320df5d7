-- Per split and shop: mean, exact median, min and max discount rate of redeemed coupons.
WITH r AS (
  SELECT p.split_id, o.merchant_id, regexp_replace(o.discount_rate, '^\s+|\s+$', '', 'g') AS t
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
  WHERE o.coupon_id IS NOT NULL AND o.date IS NOT NULL
),
v AS (
  SELECT split_id, merchant_id,
    CASE
      WHEN t LIKE '%:%' THEN
        CASE WHEN regexp_full_match(t, '[+-]?[0-9]+:[+-]?[0-9]+')
              AND TRY_CAST(split_part(t, ':', 1) AS INTEGER) <> 0
             THEN 1 - TRY_CAST(split_part(t, ':', 2) AS INTEGER) / TRY_CAST(split_part(t, ':', 1) AS INTEGER) END
      WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(t AS DOUBLE)
    END AS rate
  FROM r
)
SELECT split_id, merchant_id, avg(rate) AS mean_rate, quantile_cont(rate, 0.5) AS median_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM v GROUP BY split_id, merchant_id

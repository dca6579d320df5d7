-- Per split and shopper: redemption rate of rows sharing a spend threshold, and sharing an amount off.
WITH f AS (
  SELECT p.split_id, o.*, regexp_replace(o.discount_rate, '^\s+|\s+$', '', 'g') AS t
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
),
g AS (
  SELECT split_id, user_id, (coupon_id IS NOT NULL AND date IS NOT NULL) AS is_r,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+:[+-]?[0-9]+') THEN TRY_CAST(split_part(t, ':', 1) AS INTEGER) END AS threshold,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+:[+-]?[0-9]+') THEN TRY_CAST(split_part(t, ':', 2) AS INTEGER) END AS off
  FROM f
)
SELECT split_id, user_id, 'threshold' AS kind, threshold AS value, count(*) AS rows,
       count(*) FILTER (WHERE is_r) / count(*) AS redeem_rate
FROM g GROUP BY split_id, user_id, threshold
UNION ALL
SELECT split_id, user_id, 'off' AS kind, off AS value, count(*) AS rows,
       count(*) FILTER (WHERE is_r) / count(*) AS redeem_rate
FROM g GROUP BY split_id, user_id, off

-- Missing shares and the largest distance between cumulative shares, per feature.
WITH sides AS (
  SELECT DISTINCT 'train' AS side, 2 AS split_id, o.user_id, o.merchant_id, o.coupon_id, o.discount_rate, o.distance, o.date_received
  FROM offline_log o JOIN split_plan p ON p.split_id = 2 AND o.date_received BETWEEN p.label_from AND p.label_to
  UNION ALL
  SELECT DISTINCT 'score', 3, user_id, merchant_id, coupon_id, discount_rate, distance, date_received FROM test_log
), history AS (
  SELECT p.split_id, o.* FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
), u AS (SELECT split_id, user_id, count(*) AS n FROM history GROUP BY ALL),
m AS (SELECT split_id, merchant_id, count(*) AS n FROM history GROUP BY ALL),
c AS (SELECT split_id, coupon_id, count(*) AS n FROM history GROUP BY ALL),
terms AS (
  SELECT s.*, regexp_replace(discount_rate, '^\s+|\s+$', '', 'g') AS t, u.n AS un, m.n AS mn, c.n AS cn
  FROM sides s LEFT JOIN u USING (split_id, user_id) LEFT JOIN m USING (split_id, merchant_id) LEFT JOIN c USING (split_id, coupon_id)
), pairs AS (
  SELECT *, CASE WHEN regexp_matches(t, '^[+-]?[0-9]+:[+-]?[0-9]+$') AND TRY_CAST(split_part(t, ':', 1) AS INTEGER) > 0
    THEN TRY_CAST(split_part(t, ':', 1) AS INTEGER) END AS a, TRY_CAST(split_part(t, ':', 2) AS INTEGER) AS b
  FROM terms
), v AS (
  SELECT side,
    unnest(['distance', 'rate', 'threshold', 'off', 'day_of_week', 'user_receipts', 'merchant_receipts', 'coupon_receipts']) AS feature,
    unnest([distance::DOUBLE,
      CASE WHEN a IS NOT NULL THEN 1 - b::DOUBLE / a WHEN regexp_matches(t, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(t AS DOUBLE) END,
      a::DOUBLE, CASE WHEN a IS NOT NULL THEN b::DOUBLE END, isodow(date_received)::DOUBLE, un::DOUBLE, mn::DOUBLE, cn::DOUBLE]) AS value
  FROM pairs
), n AS (
  SELECT feature, count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'score') AS score_rows,
    count(value) FILTER (side = 'train') AS train_known, count(value) FILTER (side = 'score') AS score_known
  FROM v GROUP BY feature
), x AS (SELECT DISTINCT feature, value AS cut FROM v WHERE value IS NOT NULL),
below AS (
  SELECT feature, cut, count(*) FILTER (side = 'train') AS train_n, count(*) FILTER (side = 'score') AS score_n
  FROM x JOIN v USING (feature) WHERE value <= cut GROUP BY feature, cut
)
SELECT n.feature, 1 - train_known / nullif(train_rows, 0) AS train_missing, 1 - score_known / nullif(score_rows, 0) AS score_missing,
  max(abs(train_n / nullif(train_known, 0) - score_n / nullif(score_known, 0))) AS shift
FROM n LEFT JOIN below USING (feature) GROUP BY ALL

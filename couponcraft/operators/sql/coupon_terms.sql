-- One row per coupon of the offline and test logs: shop, terms text and parsed terms.
WITH r AS (
  SELECT coupon_id, merchant_id,
    CASE WHEN regexp_replace(discount_rate, '^\s+|\s+$', '', 'g') = ''
           OR lower(regexp_replace(discount_rate, '^\s+|\s+$', '', 'g')) = 'null' THEN NULL
         ELSE regexp_replace(discount_rate, '^\s+|\s+$', '', 'g') END AS t
  FROM (SELECT coupon_id, merchant_id, discount_rate FROM offline_log
        UNION ALL SELECT coupon_id, merchant_id, discount_rate FROM test_log)
  WHERE coupon_id IS NOT NULL
),
d AS (
  SELECT coupon_id, min(merchant_id) AS merchant_id, count(DISTINCT merchant_id) AS merchants,
         min(t) AS t, count(DISTINCT t) AS texts
  FROM r GROUP BY coupon_id
),
parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+:[+-]?[0-9]+') THEN TRY_CAST(split_part(t, ':', 1) AS INTEGER) END AS a,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+:[+-]?[0-9]+') THEN TRY_CAST(split_part(t, ':', 2) AS INTEGER) END AS b
  FROM d
)
SELECT coupon_id, merchant_id, merchants, t AS discount_rate, texts,
  CASE WHEN t LIKE '%:%' THEN CASE WHEN a <> 0 THEN 1 - b / a END
       WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS rate,
  a AS threshold, b AS off,
  CASE WHEN t LIKE '%:%' THEN 1 ELSE 0 END AS is_threshold
FROM parts

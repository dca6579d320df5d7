-- Counts of rows, repeats and each kind of dirt in the offline log, one measure per row.
WITH a AS (
  SELECT
    count(*) AS rows,
    count(*) FILTER (WHERE coupon_id IS NULL AND date IS NOT NULL) AS plain_purchases,
    count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NULL) AS unused_coupons,
    count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS redeemed_coupons,
    count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL
                      AND date_diff('day', date_received, date) BETWEEN 0 AND 15) AS redeemed_within_15_days,
    count(*) FILTER (WHERE date < date_received) AS used_before_receipt,
    count(*) FILTER (WHERE coupon_id IS NOT NULL AND date_received IS NULL) AS coupon_without_receipt,
    count(*) FILTER (WHERE distance IS NULL) AS null_distance,
    count(*) FILTER (WHERE discount_rate <> regexp_replace(discount_rate, '^\s+|\s+$', '', 'g')) AS padded_terms,
    count(*) FILTER (WHERE lower(regexp_replace(discount_rate, '^\s+|\s+$', '', 'g')) = 'null') AS sentinel_terms,
    count(DISTINCT user_id) AS users,
    count(DISTINCT merchant_id) AS merchants,
    count(DISTINCT coupon_id) AS coupons
  FROM offline_log
),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM offline_log))
SELECT measure, CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows' AS measure, rows AS value FROM a
  UNION ALL SELECT 'repeated_rows', a.rows - d.n FROM a, d
  UNION ALL SELECT 'plain_purchases', plain_purchases FROM a
  UNION ALL SELECT 'unused_coupons', unused_coupons FROM a
  UNION ALL SELECT 'redeemed_coupons', redeemed_coupons FROM a
  UNION ALL SELECT 'redeemed_within_15_days', redeemed_within_15_days FROM a
  UNION ALL SELECT 'used_before_receipt', used_before_receipt FROM a
  UNION ALL SELECT 'coupon_without_receipt', coupon_without_receipt FROM a
  UNION ALL SELECT 'null_distance', null_distance FROM a
  UNION ALL SELECT 'padded_terms', padded_terms FROM a
  UNION ALL SELECT 'sentinel_terms', sentinel_terms FROM a
  UNION ALL SELECT 'users', users FROM a
  UNION ALL SELECT 'merchants', merchants FROM a
  UNION ALL SELECT 'coupons', coupons FROM a
)

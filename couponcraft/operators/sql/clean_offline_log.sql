-- Offline rows with normalised terms and the first quarantine reason, else 'ok'.
WITH n AS (
  SELECT *, CASE WHEN regexp_replace(discount_rate, '^\s+|\s+$', '', 'g') = ''
                   OR lower(regexp_replace(discount_rate, '^\s+|\s+$', '', 'g')) = 'null' THEN NULL
                 ELSE regexp_replace(discount_rate, '^\s+|\s+$', '', 'g') END AS t
  FROM offline_log
),
v AS (
  SELECT *,
    coalesce(
      (regexp_full_match(t, '[+-]?[0-9]+:[+-]?[0-9]+')
        AND TRY_CAST(split_part(t, ':', 1) AS INTEGER) > TRY_CAST(split_part(t, ':', 2) AS INTEGER)
        AND TRY_CAST(split_part(t, ':', 2) AS INTEGER) > 0)
      OR (regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        AND TRY_CAST(t AS DOUBLE) > 0 AND TRY_CAST(t AS DOUBLE) <= 1), false) AS ok_terms
  FROM n
)
SELECT user_id, merchant_id, coupon_id, t AS discount_rate, distance, date_received, date,
  CASE
    WHEN coupon_id IS NULL AND date IS NULL THEN 'empty_row'
    WHEN coupon_id IS NOT NULL AND date_received IS NULL THEN 'coupon_without_receipt'
    WHEN date_received IS NOT NULL AND coupon_id IS NULL THEN 'receipt_without_coupon'
    WHEN t IS NOT NULL AND coupon_id IS NULL THEN 'terms_without_coupon'
    WHEN coupon_id IS NOT NULL AND (t IS NULL OR NOT ok_terms) THEN 'bad_terms'
    WHEN distance IS NOT NULL AND (distance < 0 OR distance > 10) THEN 'bad_distance'
    WHEN date < date_received THEN 'used_before_receipt'
    ELSE 'ok'
  END AS status
FROM v

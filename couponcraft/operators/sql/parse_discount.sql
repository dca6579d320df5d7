-- One row per distinct trimmed terms text: rate, spend threshold, amount off, threshold flag.
WITH texts AS (
  SELECT DISTINCT regexp_replace(discount_rate, '^\s+|\s+$', '', 'g') AS t
  FROM (SELECT discount_rate FROM offline_log UNION ALL SELECT discount_rate FROM test_log)
),
kept AS (SELECT t FROM texts WHERE t IS NOT NULL AND t <> '' AND lower(t) <> 'null'),
parts AS (
  SELECT t,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+:[+-]?[0-9]+') THEN TRY_CAST(split_part(t, ':', 1) AS INTEGER) END AS a,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+:[+-]?[0-9]+') THEN TRY_CAST(split_part(t, ':', 2) AS INTEGER) END AS b
  FROM kept
)
SELECT t AS discount_rate,
  CASE WHEN t LIKE '%:%' THEN CASE WHEN a <> 0 THEN 1 - b / a END
       WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS rate,
  a AS threshold, b AS off,
  CASE WHEN t LIKE '%:%' THEN 1 ELSE 0 END AS is_threshold
FROM parts

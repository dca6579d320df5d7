WITH l AS (
  SELECT coupon_id, date_received, trim(discount_rate) AS terms FROM offline_log
  UNION ALL
  SELECT coupon_id, date_received, trim(discount_rate) FROM test_log
), n AS (
  SELECT coupon_id, date_received, terms, count(*) AS n FROM l
  WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL AND terms NOT IN ('', 'null') GROUP BY ALL
), d AS (
  SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY coupon_id, date_received ORDER BY n DESC, terms) = 1
), c AS (
  SELECT * FROM d QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY coupon_id ORDER BY date_received)
)
SELECT coupon_id, date_received AS valid_from,
  lead(date_received) OVER (PARTITION BY coupon_id ORDER BY date_received) - 1 AS valid_to, terms,
  CASE WHEN contains(terms, ':')
    THEN 1 - split_part(terms, ':', 2)::DOUBLE / split_part(terms, ':', 1)::DOUBLE ELSE terms::DOUBLE END AS rate,
  CASE WHEN contains(terms, ':') THEN split_part(terms, ':', 1)::INT END AS threshold,
  CASE WHEN contains(terms, ':') THEN split_part(terms, ':', 2)::INT END AS off,
  contains(terms, ':')::INT AS is_threshold
FROM c

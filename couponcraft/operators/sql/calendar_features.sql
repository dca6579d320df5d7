-- Calendar columns of every distinct receipt day of the offline and test logs.
WITH d AS (
  SELECT DISTINCT date_received FROM (SELECT date_received FROM offline_log UNION ALL SELECT date_received FROM test_log)
  WHERE date_received IS NOT NULL
)
SELECT date_received, isodow(date_received) AS day_of_week, day(date_received) AS day_of_month,
  CASE WHEN isodow(date_received) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN isodow(date_received) = 1 THEN 1 ELSE 0 END AS weekday1,
  CASE WHEN isodow(date_received) = 2 THEN 1 ELSE 0 END AS weekday2,
  CASE WHEN isodow(date_received) = 3 THEN 1 ELSE 0 END AS weekday3,
  CASE WHEN isodow(date_received) = 4 THEN 1 ELSE 0 END AS weekday4,
  CASE WHEN isodow(date_received) = 5 THEN 1 ELSE 0 END AS weekday5,
  CASE WHEN isodow(date_received) = 6 THEN 1 ELSE 0 END AS weekday6,
  CASE WHEN isodow(date_received) = 7 THEN 1 ELSE 0 END AS weekday7
FROM d

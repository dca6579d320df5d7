-- Per split and shopper in the online window: buys, receives and receipts per click, legacy and corrected.
WITH o AS (
  SELECT p.split_id, l.*
  FROM online_log l JOIN split_plan p ON l.date_received BETWEEN p.online_from AND p.online_to
),
c AS (
  SELECT split_id, user_id,
    count(*) FILTER (WHERE action = 0) AS clicks,
    count(*) FILTER (WHERE action = 1) AS buys,
    count(*) FILTER (WHERE action = 2) AS receives,
    count(*) FILTER (WHERE date_received IS NOT NULL) AS received
  FROM o GROUP BY split_id, user_id
)
SELECT split_id, user_id,
  CASE WHEN clicks = 0 THEN 0.0 END AS buy_click,
  CASE WHEN clicks = 0 THEN 0.0 END AS receive_click,
  CASE WHEN clicks = 0 THEN 0.0 END AS received_click,
  CASE WHEN clicks = 0 THEN 0.0 ELSE buys / clicks END AS buy_click_fixed,
  CASE WHEN clicks = 0 THEN 0.0 ELSE receives / clicks END AS receive_click_fixed,
  CASE WHEN clicks = 0 THEN 0.0 ELSE received / clicks END AS received_click_fixed
FROM c

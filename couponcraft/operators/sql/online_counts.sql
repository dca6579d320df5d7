-- Per split and shopper in the online window: counts and shares of clicks, buys, receipts, redemptions.
WITH o AS (
  SELECT p.split_id, l.*
  FROM online_log l JOIN split_plan p ON l.date_received BETWEEN p.online_from AND p.online_to
)
SELECT split_id, user_id,
  count(*) AS rows,
  count(*) FILTER (WHERE action = 0) AS clicks,
  count(*) FILTER (WHERE action = 0) / count(*) AS click_share,
  count(*) FILTER (WHERE action = 1) AS buys,
  count(*) FILTER (WHERE action = 1) / count(*) AS buy_share,
  count(*) FILTER (WHERE action = 2) AS receives,
  count(*) FILTER (WHERE action = 2) / count(*) AS receive_share,
  nullif(count(*) FILTER (WHERE date IS NULL), 0) AS not_used,
  nullif(count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL), 0) AS redeemed,
  count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) / count(*) AS redeem_share,
  nullif(count(*) FILTER (WHERE date IS NOT NULL), 0) AS purchases,
  count(*) FILTER (WHERE date_received IS NOT NULL) AS received,
  count(*) FILTER (WHERE date_received IS NOT NULL) / count(*) AS received_share
FROM o GROUP BY split_id, user_id

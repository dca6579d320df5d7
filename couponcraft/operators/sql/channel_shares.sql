-- Per split and shopper in either window: offline share against online of four kinds of rows.
WITH f AS (
  SELECT p.split_id, o.*
  FROM offline_log o JOIN split_plan p ON o.date_received BETWEEN p.feature_from AND p.feature_to
),
o AS (
  SELECT p.split_id, l.*
  FROM online_log l JOIN split_plan p ON l.date_received BETWEEN p.online_from AND p.online_to
),
fc AS (
  SELECT split_id, user_id,
    count(*) FILTER (WHERE date IS NULL) AS nodate,
    count(*) FILTER (WHERE date IS NOT NULL) AS dated,
    count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS red,
    count(*) FILTER (WHERE date_received IS NOT NULL) AS recv
  FROM f GROUP BY split_id, user_id
),
oc AS (
  SELECT split_id, user_id,
    count(*) FILTER (WHERE date IS NULL) AS nodate,
    count(*) FILTER (WHERE date IS NOT NULL) AS dated,
    count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS red,
    count(*) FILTER (WHERE date_received IS NOT NULL) AS recv
  FROM o GROUP BY split_id, user_id
),
j AS (
  SELECT coalesce(fc.split_id, oc.split_id) AS split_id, coalesce(fc.user_id, oc.user_id) AS user_id,
    coalesce(fc.nodate, 0) AS f_nodate, coalesce(oc.nodate, 0) AS o_nodate,
    coalesce(fc.dated, 0) AS f_dated, coalesce(oc.dated, 0) AS o_dated,
    coalesce(fc.red, 0) AS f_red, coalesce(oc.red, 0) AS o_red,
    coalesce(fc.recv, 0) AS f_recv, coalesce(oc.recv, 0) AS o_recv
  FROM fc FULL OUTER JOIN oc ON fc.split_id = oc.split_id AND fc.user_id = oc.user_id
)
SELECT split_id, user_id,
  f_nodate / nullif(f_nodate + o_nodate, 0) AS nonpurchase_share,
  f_dated / nullif(f_dated + o_dated, 0) AS purchase_share,
  o_red / nullif(f_red + o_red, 0) AS redeem_share,
  f_red / nullif(f_red + o_red, 0) AS redeem_share_fixed,
  f_recv / nullif(f_recv + o_recv, 0) AS receipt_share
FROM j

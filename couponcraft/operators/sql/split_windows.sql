-- Per split and role: rows and distinct shoppers of the feature, label and online windows.
WITH fw AS (
  SELECT p.split_id, count(o.user_id) AS rows, count(DISTINCT o.user_id) AS users
  FROM split_plan p LEFT JOIN offline_log o ON o.date_received BETWEEN p.feature_from AND p.feature_to
  GROUP BY p.split_id
),
lw_off AS (
  SELECT p.split_id, o.user_id
  FROM split_plan p JOIN offline_log o ON o.date_received BETWEEN p.label_from AND p.label_to
  WHERE p.label_source = 'offline_log'
),
lw_test AS (
  SELECT p.split_id, t.user_id FROM split_plan p, test_log t WHERE p.label_source = 'test_log'
),
lw AS (
  SELECT p.split_id, count(l.user_id) AS rows, count(DISTINCT l.user_id) AS users
  FROM split_plan p LEFT JOIN (SELECT * FROM lw_off UNION ALL SELECT * FROM lw_test) l ON l.split_id = p.split_id
  GROUP BY p.split_id
),
ow AS (
  SELECT p.split_id, count(o.user_id) AS rows, count(DISTINCT o.user_id) AS users
  FROM split_plan p LEFT JOIN online_log o ON o.date_received BETWEEN p.online_from AND p.online_to
  GROUP BY p.split_id
)
SELECT split_id, 'feature' AS role, rows, users FROM fw
UNION ALL SELECT split_id, 'label' AS role, rows, users FROM lw
UNION ALL SELECT split_id, 'online' AS role, rows, users FROM ow

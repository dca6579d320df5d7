WITH b AS (
  SELECT DISTINCT merchant_id, user_id FROM offline_log
  WHERE date IS NOT NULL AND merchant_id IS NOT NULL AND user_id IS NOT NULL
), n AS (
  SELECT merchant_id, count(*) AS buyers FROM b GROUP BY ALL
), p AS (
  SELECT x.merchant_id, y.merchant_id AS similar_merchant, count(*) AS shared
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.merchant_id <> y.merchant_id GROUP BY ALL
), s AS (
  SELECT p.*, shared / (n.buyers + o.buyers - shared) AS similarity
  FROM p JOIN n USING (merchant_id) JOIN n o ON o.merchant_id = similar_merchant
)
SELECT merchant_id, row_number() OVER (PARTITION BY merchant_id ORDER BY similarity DESC, similar_merchant)::INT AS rank,
  similar_merchant, shared, similarity
FROM s QUALIFY rank <= 10

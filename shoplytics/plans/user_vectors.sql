-- Each paying user's sparse payment-count vector over the known shops.
WITH vocab AS (
  SELECT shop_id, CAST(row_number() OVER (ORDER BY shop_id) - 1 AS INTEGER) AS slot
  FROM (SELECT DISTINCT shop_id FROM shop_info)
),
width AS (SELECT CAST(COUNT(*) AS INTEGER) AS size FROM vocab),
counts AS (
  SELECT p.user_id, v.slot, v.shop_id, COUNT(*) AS n
  FROM user_pay p JOIN vocab v USING (shop_id) GROUP BY p.user_id, v.slot, v.shop_id
),
vectors AS (
  SELECT user_id, (SELECT size FROM width) AS size, list(slot ORDER BY slot) AS indices,
         list(CAST(n AS DOUBLE) ORDER BY slot) AS values
  FROM counts GROUP BY user_id
)
SELECT * FROM vectors

-- Distinct payments, buyers and shops per month and level of the category path.
WITH paid AS (
  SELECT DISTINCT user_id, shop_id, t FROM (
    SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp, ' '), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                  THEN TRY_CAST(trim(time_stamp, ' ') AS TIMESTAMP) END AS t FROM user_pay)
  WHERE t IS NOT NULL
), placed AS (
  SELECT CAST(date_trunc('month', t) AS DATE) AS month, user_id, shop_id, cate_1_name AS a, cate_2_name AS b, cate_3_name AS c
  FROM paid JOIN (SELECT DISTINCT * FROM shop_info) USING (shop_id)
), levels AS (
  SELECT month, 0 AS level, NULL AS a, NULL AS b, NULL AS c, user_id, shop_id FROM placed
  UNION ALL SELECT month, 1, a, NULL, NULL, user_id, shop_id FROM placed
  UNION ALL SELECT month, 2, a, b, NULL, user_id, shop_id FROM placed
  UNION ALL SELECT month, 3, a, b, c, user_id, shop_id FROM placed
)
SELECT month, level, a AS cate_1_name, b AS cate_2_name, c AS cate_3_name, COUNT(*) AS payments,
       COUNT(DISTINCT user_id) AS buyers, COUNT(DISTINCT shop_id) AS shops
FROM levels GROUP BY month, level, a, b, c

-- Shops paid at but missing from the shop table.
WITH typed AS (SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay)
SELECT shop_id, COUNT(*) AS payments, COUNT(DISTINCT user_id) AS buyers,
       MIN(t) AS first_time, MAX(t) AS last_time
FROM typed ANTI JOIN shop_info USING (shop_id)
GROUP BY shop_id

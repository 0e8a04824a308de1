-- Payments and buyers per shop and event day, counting rows landed within the allowance.
WITH typed AS (SELECT user_id, shop_id, landed_at, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay),
counted AS (
  SELECT DISTINCT shop_id, CAST(t AS DATE) AS event_date, user_id, t
  FROM typed
  WHERE t IS NOT NULL AND landed_at <= CAST(CAST(t AS DATE) + INTERVAL 3 DAY AS TIMESTAMP)
)
SELECT shop_id, event_date, COUNT(*) AS payments, COUNT(DISTINCT user_id) AS buyers
FROM counted GROUP BY shop_id, event_date

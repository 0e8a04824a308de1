-- One payment per user, shop and second, with copies and first and last arrival.
WITH typed AS (SELECT user_id, shop_id, landed_at, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay)
SELECT user_id, shop_id, t AS event_time, COUNT(*) AS copies,
       MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
FROM typed WHERE t IS NOT NULL
GROUP BY user_id, shop_id, t

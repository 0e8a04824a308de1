-- Each distinct valid payment time with the instants one day before and after it.
WITH typed AS (SELECT DISTINCT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay)
SELECT user_id, shop_id, t AS pay_time, t - INTERVAL 1 DAY AS window_start,
       t + INTERVAL 1 DAY AS window_end
FROM typed WHERE t IS NOT NULL

-- Valid payments of June, July and August 2016 tagged with their period.
WITH typed AS (SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay)
SELECT CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END AS period, user_id, shop_id, t AS event_time
FROM typed WHERE CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END IS NOT NULL

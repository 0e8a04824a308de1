-- Typed payment and view rows with a valid time, tagged with source and month.
WITH ev AS (
  SELECT 'pay' AS source, user_id, shop_id, time_stamp, landed_at FROM user_pay
  UNION ALL
  SELECT 'view', user_id, shop_id, time_stamp, landed_at FROM user_view
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM ev
)
SELECT source, user_id, shop_id, t AS event_time, CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END AS period, landed_at
FROM typed WHERE t IS NOT NULL

-- Arrival delay per source and event month.
WITH raw AS (
  SELECT 'pay' AS source, user_id, shop_id, time_stamp, landed_at FROM user_pay
  UNION ALL
  SELECT 'view', user_id, shop_id, time_stamp, landed_at FROM user_view
),
typed AS (SELECT source, landed_at, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM raw)
SELECT source, COALESCE(CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END, 'other') AS period, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE landed_at > t + INTERVAL 1 HOUR) AS late_rows,
       MAX((epoch_us(landed_at) - epoch_us(t)) / 1e6) AS max_delay_seconds,
       COUNT(*) FILTER (WHERE year(landed_at) * 12 + month(landed_at) > year(t) * 12 + month(t)) AS landed_next_month
FROM typed WHERE t IS NOT NULL
GROUP BY ALL

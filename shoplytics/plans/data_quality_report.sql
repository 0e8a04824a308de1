-- Dirt in payments and views per source table.
WITH raw AS (
  SELECT 'pay' AS source, user_id, shop_id, time_stamp, landed_at FROM user_pay
  UNION ALL
  SELECT 'view', user_id, shop_id, time_stamp, landed_at FROM user_view
),
typed AS (
  SELECT r.*, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t, s.shop_id IS NULL AS unknown
  FROM raw r LEFT JOIN (SELECT DISTINCT shop_id FROM shop_info) s USING (shop_id)
),
distinct_rows AS (
  SELECT source, COUNT(*) AS d FROM (SELECT DISTINCT source, user_id, shop_id, time_stamp, landed_at FROM raw)
  GROUP BY source
)
SELECT source, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE time_stamp IS NULL) AS null_times,
       COUNT(*) FILTER (WHERE time_stamp IS NOT NULL AND t IS NULL) AS bad_times,
       COUNT(*) FILTER (WHERE t IS NOT NULL AND trim(time_stamp) <> time_stamp) AS padded_times,
       COUNT(*) - ANY_VALUE(d) AS repeated_rows,
       COUNT(*) FILTER (WHERE unknown) AS unknown_shop_rows,
       COUNT(*) FILTER (WHERE landed_at > t + INTERVAL 1 DAY) AS late_rows
FROM typed JOIN distinct_rows USING (source)
GROUP BY source

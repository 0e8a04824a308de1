-- New buyers of each shop by month, and how many of them pay there in each month from then on.
WITH typed AS (
  SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay
), active AS (
  SELECT DISTINCT user_id, shop_id, CAST(date_trunc('month', t) AS DATE) AS month FROM typed WHERE t IS NOT NULL
), joined AS (
  SELECT *, min(month) OVER (PARTITION BY user_id, shop_id) AS first_month FROM active
)
SELECT shop_id, first_month, month, count(*) AS buyers FROM joined GROUP BY ALL

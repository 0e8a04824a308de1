-- Payments, views and payments led by a view of the day before, per shop and event day.
WITH pay AS (
  SELECT DISTINCT user_id, shop_id, t FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(time_stamp, ' '), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN TRY_CAST(trim(time_stamp, ' ') AS TIMESTAMP) END AS t FROM user_pay)
  WHERE t IS NOT NULL AND landed_at <= t + INTERVAL 48 HOURS
), seen AS (
  SELECT DISTINCT user_id, shop_id, t FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(time_stamp, ' '), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN TRY_CAST(trim(time_stamp, ' ') AS TIMESTAMP) END AS t FROM user_view)
  WHERE t IS NOT NULL AND landed_at <= t + INTERVAL 48 HOURS
), led AS (
  SELECT DISTINCT p.user_id, p.shop_id, p.t FROM pay p JOIN seen v USING (user_id, shop_id)
  WHERE v.t > p.t - INTERVAL 1 DAY AND v.t <= p.t AND date_trunc('month', v.t) = date_trunc('month', p.t)
), events AS (
  SELECT shop_id, t, 1 AS payments, 0 AS views, 0 AS led FROM pay
  UNION ALL SELECT shop_id, t, 0, 1, 0 FROM seen
  UNION ALL SELECT shop_id, t, 0, 0, 1 FROM led
)
SELECT shop_id, CAST(t AS DATE) AS event_date, CAST(SUM(payments) AS BIGINT) AS payments,
       CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(led) AS BIGINT) AS led_payments
FROM events GROUP BY ALL

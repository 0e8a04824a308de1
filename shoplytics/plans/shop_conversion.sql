-- Per shop and month: payments, views, converted payments and unconverted views.
WITH p0 AS (SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay),
v0 AS (SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_view),
pay AS (SELECT CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END AS period, user_id, shop_id, t FROM p0 WHERE CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END IS NOT NULL),
vw AS (SELECT CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END AS period, user_id, shop_id, t FROM v0 WHERE CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END IS NOT NULL),
attributed AS (
  SELECT DISTINCT p.period, p.user_id, p.shop_id, p.t AS pay_time, v.t AS view_time
  FROM pay p JOIN vw v
    ON p.period = v.period AND p.user_id = v.user_id AND p.shop_id = v.shop_id
   AND v.t > p.t - INTERVAL 1 DAY AND v.t <= p.t
),
keys AS (SELECT period, shop_id FROM pay UNION SELECT period, shop_id FROM vw),
pays AS (SELECT period, shop_id, COUNT(*) AS n FROM pay GROUP BY ALL),
views AS (SELECT period, shop_id, COUNT(*) AS n FROM vw GROUP BY ALL),
conv AS (SELECT period, shop_id, COUNT(DISTINCT (user_id, pay_time)) AS n FROM attributed GROUP BY ALL),
unconv AS (
  SELECT v.period, v.shop_id, COUNT(*) AS n
  FROM vw v ANTI JOIN (SELECT DISTINCT period, user_id, shop_id FROM pay) p
    ON v.period = p.period AND v.user_id = p.user_id AND v.shop_id = p.shop_id
  GROUP BY ALL
)
SELECT k.period, k.shop_id, COALESCE(pays.n, 0) AS payments, COALESCE(views.n, 0) AS views,
       COALESCE(conv.n, 0) AS converted_payments, COALESCE(unconv.n, 0) AS unconverted_views
FROM keys k
LEFT JOIN pays USING (period, shop_id) LEFT JOIN views USING (period, shop_id)
LEFT JOIN conv USING (period, shop_id) LEFT JOIN unconv USING (period, shop_id)

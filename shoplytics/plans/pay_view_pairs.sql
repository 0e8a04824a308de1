-- Every view with each payment of its user and shop in the same month; unmatched views kept.
WITH p0 AS (SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay),
v0 AS (SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_view),
pay AS (SELECT CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END AS period, user_id, shop_id, t FROM p0 WHERE CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END IS NOT NULL),
vw AS (SELECT CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END AS period, user_id, shop_id, t FROM v0 WHERE CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END IS NOT NULL)
SELECT v.period, v.user_id, v.shop_id, v.t AS view_time, p.t AS pay_time
FROM vw v LEFT JOIN pay p
  ON v.period = p.period AND v.user_id = p.user_id AND v.shop_id = p.shop_id

-- Every example of the train and test months as a comma-joined line.
WITH p0 AS (SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay),
v0 AS (SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_view),
pay AS (SELECT CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END AS period, user_id, shop_id, t FROM p0 WHERE CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END IN ('train', 'test')),
vw AS (SELECT CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END AS period, user_id, shop_id, t FROM v0 WHERE CASE strftime(t, '%Y-%m') WHEN '2016-06' THEN 'history' WHEN '2016-07' THEN 'train' WHEN '2016-08' THEN 'test' END IN ('train', 'test')),
attributed AS (
  SELECT DISTINCT p.period, p.user_id, p.shop_id, p.t AS pay_time, v.t AS view_time
  FROM pay p JOIN vw v
    ON p.period = v.period AND p.user_id = v.user_id AND p.shop_id = v.shop_id
   AND v.t > p.t - INTERVAL 1 DAY AND v.t <= p.t
),
positives AS (
  SELECT period, 1 AS label, user_id, shop_id, COUNT(*) AS view_times
  FROM attributed GROUP BY period, user_id, shop_id, pay_time
), negatives AS (
  SELECT v.period, 0 AS label, v.user_id, v.shop_id, CAST(1 AS BIGINT) AS view_times
  FROM vw v ANTI JOIN (SELECT DISTINCT period, user_id, shop_id FROM pay) p
    ON v.period = p.period AND v.user_id = p.user_id AND v.shop_id = p.shop_id
), examples AS (
  SELECT * FROM positives UNION ALL SELECT * FROM negatives
)
SELECT period, concat_ws(',', label, user_id, shop_id, view_times) AS line FROM examples

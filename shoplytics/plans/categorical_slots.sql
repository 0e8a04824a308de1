-- Values of features with at most 20 distinct values, indexed with 0.0 first.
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
),
shops AS (SELECT DISTINCT * FROM shop_info),
encoded AS (
  SELECT shop_id, CAST((SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (SELECT list_reduce([0::BIGINT] || flatten(list_transform(regexp_extract_all(city_name, '(?s).'), lambda x: CASE WHEN unicode(x) > 65535 THEN [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] ELSE [unicode(x)::BIGINT] END)), lambda h, u: (h * 31 + u) % 4294967296) AS h)) AS INTEGER) AS city_number, location_id, per_pay, score, comment_cnt, shop_level,
         cate_1_name, cate_2_name, cate_3_name
  FROM shops
),
attrs AS (
  SELECT shop_id, city_number,
         TRY_CAST(CAST(city_number AS VARCHAR) || CAST(location_id AS VARCHAR) AS BIGINT) AS location_number,
         COALESCE(per_pay, 0.0) AS per_pay, COALESCE(score, 0.0) AS score,
         COALESCE(comment_cnt, 0) AS comment_cnt, COALESCE(shop_level, 0) AS shop_level,
         COALESCE(cate_1_name, '0') AS cate_1_name, COALESCE(cate_2_name, '0') AS cate_2_name,
         COALESCE(cate_3_name, '0') AS cate_3_name
  FROM encoded
),
hist AS (
  SELECT user_id, shop_id FROM (SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay)
  WHERE strftime(t, '%Y-%m') = '2016-06'
),
profiles AS (
  SELECT h.user_id, COUNT(*) AS pay_times, AVG(COALESCE(s.per_pay, 0.0)) AS avg_per_pay
  FROM hist h JOIN (SELECT DISTINCT shop_id, per_pay FROM shop_info) s USING (shop_id)
  GROUP BY h.user_id
),
features AS (
  SELECT e.period, e.label, CAST(e.view_times AS DOUBLE) AS view_times,
         CAST(a.per_pay AS DOUBLE) AS per_pay, CAST(a.score AS DOUBLE) AS score,
         CAST(a.comment_cnt AS DOUBLE) AS comment_cnt, CAST(a.shop_level AS DOUBLE) AS shop_level,
         CAST(COALESCE(pr.pay_times, 0) AS DOUBLE) AS pay_times,
         COALESCE(pr.avg_per_pay, 0.0) AS avg_per_pay
  FROM examples e JOIN attrs a USING (shop_id) LEFT JOIN profiles pr USING (user_id)
),
long AS (
  SELECT feature, value FROM (SELECT * FROM features WHERE period = 'train')
  UNPIVOT (value FOR feature IN (view_times, per_pay, score, comment_cnt, shop_level, pay_times, avg_per_pay))
),
distinct_values AS (SELECT DISTINCT feature, value FROM long),
small AS (SELECT feature FROM distinct_values GROUP BY feature HAVING COUNT(*) <= 20)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value <> 0.0, value) - 1 AS INTEGER) AS index
FROM distinct_values SEMI JOIN small USING (feature)

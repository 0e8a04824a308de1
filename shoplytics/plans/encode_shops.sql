-- Shops with city and location encoded as numbers and missing attributes zero-filled.
WITH shops AS (SELECT DISTINCT * FROM shop_info),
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
)
SELECT * FROM attrs

-- Per exact city spelling: its code, shops, payments and distinct buyers.
WITH cities AS (SELECT DISTINCT shop_id, city_name FROM shop_info),
shops AS (SELECT city_name, COUNT(DISTINCT shop_id) AS shops FROM cities GROUP BY city_name),
paid AS (
  SELECT c.city_name, COUNT(*) AS payments, COUNT(DISTINCT p.user_id) AS buyers
  FROM user_pay p JOIN cities c USING (shop_id) GROUP BY c.city_name
)
SELECT city_name, CAST((SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (SELECT list_reduce([0::BIGINT] || flatten(list_transform(regexp_extract_all(city_name, '(?s).'), lambda x: CASE WHEN unicode(x) > 65535 THEN [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] ELSE [unicode(x)::BIGINT] END)), lambda h, u: (h * 31 + u) % 4294967296) AS h)) AS INTEGER) AS city_number, shops, COALESCE(payments, 0) AS payments,
       COALESCE(buyers, 0) AS buyers
FROM shops LEFT JOIN paid USING (city_name)

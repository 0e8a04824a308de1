-- Each exact city spelling with its numeric code and number of shops.
SELECT city_name, CAST((SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (SELECT list_reduce([0::BIGINT] || flatten(list_transform(regexp_extract_all(city_name, '(?s).'), lambda x: CASE WHEN unicode(x) > 65535 THEN [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] ELSE [unicode(x)::BIGINT] END)), lambda h, u: (h * 31 + u) % 4294967296) AS h)) AS INTEGER) AS city_number, COUNT(DISTINCT shop_id) AS shops
FROM shop_info GROUP BY city_name

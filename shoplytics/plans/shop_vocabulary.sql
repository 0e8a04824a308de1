-- Each known shop's 0-based slot in ascending shop_id order.
SELECT shop_id, CAST(row_number() OVER (ORDER BY shop_id) - 1 AS INTEGER) AS slot
FROM (SELECT DISTINCT shop_id FROM shop_info)

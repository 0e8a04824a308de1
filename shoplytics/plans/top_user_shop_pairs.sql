-- The 100 user/shop pairs with the most payments.
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id, shop_id) AS INTEGER) AS rank, user_id, shop_id, n
FROM (SELECT user_id, shop_id, COUNT(*) AS n FROM user_pay GROUP BY user_id, shop_id)
QUALIFY rank <= 100

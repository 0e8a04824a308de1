-- Payment rows per user and shop, whatever their time.
SELECT user_id, shop_id, COUNT(*) AS n FROM user_pay GROUP BY user_id, shop_id

-- Each user's map from shop to payment count.
SELECT user_id, map(list(shop_id ORDER BY shop_id), list(n ORDER BY shop_id)) AS shops
FROM (SELECT user_id, shop_id, COUNT(*) AS n FROM user_pay GROUP BY user_id, shop_id)
GROUP BY user_id

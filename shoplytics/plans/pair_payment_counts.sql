-- For every user/shop pair seen in views, that user's payments at that shop.
WITH pairs AS (SELECT DISTINCT user_id, shop_id FROM user_view),
counts AS (SELECT user_id, shop_id, COUNT(*) AS n FROM user_pay GROUP BY user_id, shop_id)
SELECT p.user_id, p.shop_id, COALESCE(c.n, 0) AS n
FROM pairs p LEFT JOIN counts c USING (user_id, shop_id)

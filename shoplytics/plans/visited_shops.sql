-- Which shops each user has ever paid at.
SELECT DISTINCT user_id, shop_id FROM user_pay

-- Every 59th payment row in arrival order.
WITH numbered AS (
  SELECT row_number() OVER (ORDER BY landed_at NULLS FIRST, user_id NULLS FIRST,
                                     shop_id NULLS FIRST, time_stamp NULLS FIRST) AS position,
         user_id, shop_id, time_stamp, landed_at
  FROM user_pay
)
SELECT position, user_id, shop_id, time_stamp, landed_at FROM numbered WHERE position % 59 = 0

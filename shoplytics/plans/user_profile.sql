-- Per user: history-month payments at known shops and their mean shop price level.
WITH hist AS (
  SELECT user_id, shop_id FROM (SELECT user_id, shop_id, CASE WHEN regexp_full_match(trim(time_stamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(time_stamp), '%Y-%m-%d %H:%M:%S') END AS t FROM user_pay)
  WHERE strftime(t, '%Y-%m') = '2016-06'
),
profiles AS (
  SELECT h.user_id, COUNT(*) AS pay_times, AVG(COALESCE(s.per_pay, 0.0)) AS avg_per_pay
  FROM hist h JOIN (SELECT DISTINCT shop_id, per_pay FROM shop_info) s USING (shop_id)
  GROUP BY h.user_id
)
SELECT * FROM profiles

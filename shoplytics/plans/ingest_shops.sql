-- Typed shop records of the accepted shop lines.
WITH shop_split AS (
  SELECT file_name, line_no, line_text, l, string_split(l, ',') AS f
  FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS l FROM feed_lines WHERE feed = 'shop')
),
shop_fields AS (
  SELECT file_name, line_no, line_text, l, len(f) AS n,
         COALESCE(f[1], '') AS f1, COALESCE(f[2], '') AS f2, COALESCE(f[3], '') AS f3,
         COALESCE(f[4], '') AS f4, COALESCE(f[5], '') AS f5, COALESCE(f[6], '') AS f6,
         COALESCE(f[7], '') AS f7, COALESCE(f[8], '') AS f8, COALESCE(f[9], '') AS f9,
         COALESCE(f[10], '') AS f10
  FROM shop_split
),
shop_status AS (
  SELECT *, CASE
    WHEN trim(l) = '' THEN 'empty'
    WHEN n < 3 OR n > 10 THEN 'field_count'
    WHEN NOT (regexp_full_match(f1, '[+-]?\d+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL
              AND regexp_full_match(f3, '[+-]?\d+') AND TRY_CAST(f3 AS INTEGER) IS NOT NULL
              AND f2 <> '') THEN 'bad_id'
    WHEN NOT ((f4 = '' OR regexp_full_match(f4, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
              AND (f5 = '' OR regexp_full_match(f5, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
              AND (f6 = '' OR (regexp_full_match(f6, '[+-]?\d+') AND TRY_CAST(f6 AS INTEGER) IS NOT NULL))
              AND (f7 = '' OR (regexp_full_match(f7, '[+-]?\d+') AND TRY_CAST(f7 AS INTEGER) IS NOT NULL)))
      THEN 'bad_number'
    ELSE 'ok' END AS status
  FROM shop_fields
)
SELECT file_name, line_no, CAST(f1 AS BIGINT) AS shop_id, NULLIF(f2, '') AS city_name,
       CAST(f3 AS INTEGER) AS location_id, TRY_CAST(NULLIF(f4, '') AS DOUBLE) AS per_pay,
       TRY_CAST(NULLIF(f5, '') AS DOUBLE) AS score, TRY_CAST(NULLIF(f6, '') AS INTEGER) AS comment_cnt,
       TRY_CAST(NULLIF(f7, '') AS INTEGER) AS shop_level, NULLIF(f8, '') AS cate_1_name,
       NULLIF(f9, '') AS cate_2_name, NULLIF(f10, '') AS cate_3_name
FROM shop_status WHERE status = 'ok'

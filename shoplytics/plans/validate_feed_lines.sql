-- A validation status for every landed line.
WITH split AS (
  SELECT feed, file_name, line_no, line_text, l, string_split(l, ',') AS f
  FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS l FROM feed_lines)
),
events AS (
  SELECT feed, file_name, line_no, line_text, l, len(f) AS n,
         CASE WHEN regexp_full_match(trim(f[1]), '[+-]?\d+') OR regexp_full_match(trim(f[1]), '[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+') THEN CASE WHEN TRY_CAST(trim(f[1]) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(f[1]) AS DECIMAL(38,18))) AND TRY_CAST(trim(f[1]) AS DOUBLE) = floor(TRY_CAST(trim(f[1]) AS DOUBLE)) AND TRY_CAST(trim(f[1]) AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(trim(f[1]) AS DECIMAL(38,18)) AS BIGINT) END END AS user_id,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?\d+') OR regexp_full_match(trim(f[2]), '[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+') THEN CASE WHEN TRY_CAST(trim(f[2]) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(f[2]) AS DECIMAL(38,18))) AND TRY_CAST(trim(f[2]) AS DOUBLE) = floor(TRY_CAST(trim(f[2]) AS DOUBLE)) AND TRY_CAST(trim(f[2]) AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(trim(f[2]) AS DECIMAL(38,18)) AS BIGINT) END END AS shop_id,
         CASE WHEN regexp_full_match(trim(f[3]), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(f[3]), '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM split WHERE feed IN ('pay', 'view')
),
event_status AS (
  SELECT *, CASE WHEN trim(l) = '' THEN 'empty'
                 WHEN lower(trim(l)) = 'user_id,shop_id,time_stamp' THEN 'header'
                 WHEN n <> 3 THEN 'field_count'
                 WHEN user_id IS NULL OR shop_id IS NULL THEN 'bad_id'
                 WHEN event_time IS NULL THEN 'bad_time'
                 ELSE 'ok' END AS status
  FROM events
),
shop_split AS (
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
SELECT feed, file_name, line_no, status FROM event_status
UNION ALL
SELECT 'shop', file_name, line_no, status FROM shop_status

-- Accepted lines of the July 2016 payment files.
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
)
SELECT file_name, line_no, user_id, shop_id, event_time
FROM event_status
WHERE status = 'ok' AND feed = 'pay' AND regexp_full_match(file_name, 'pay/2016-07/[^/]*\.csv')

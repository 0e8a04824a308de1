-- User and shop ids of every 59th line of each payment file.
WITH split AS (
  SELECT feed, file_name, line_no, string_split(regexp_replace(line_text, '\r$', ''), ',') AS f
  FROM feed_lines
),
ids AS (
  SELECT feed, file_name, line_no, len(f) AS n,
         CASE WHEN regexp_full_match(trim(f[1]), '[+-]?\d+') OR regexp_full_match(trim(f[1]), '[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+') THEN CASE WHEN TRY_CAST(trim(f[1]) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(f[1]) AS DECIMAL(38,18))) AND TRY_CAST(trim(f[1]) AS DOUBLE) = floor(TRY_CAST(trim(f[1]) AS DOUBLE)) AND TRY_CAST(trim(f[1]) AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(trim(f[1]) AS DECIMAL(38,18)) AS BIGINT) END END AS user_id,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?\d+') OR regexp_full_match(trim(f[2]), '[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+') THEN CASE WHEN TRY_CAST(trim(f[2]) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(f[2]) AS DECIMAL(38,18))) AND TRY_CAST(trim(f[2]) AS DOUBLE) = floor(TRY_CAST(trim(f[2]) AS DOUBLE)) AND TRY_CAST(trim(f[2]) AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(trim(f[2]) AS DECIMAL(38,18)) AS BIGINT) END END AS shop_id
  FROM split
)
SELECT file_name, line_no, user_id, shop_id FROM ids
WHERE feed = 'pay' AND line_no % 59 = 0 AND n >= 2 AND user_id IS NOT NULL AND shop_id IS NOT NULL

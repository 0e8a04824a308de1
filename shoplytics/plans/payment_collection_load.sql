-- Payment documents with their top-level fields: strings as text, other values as written.
WITH parsed AS (
  SELECT doc_id, CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS d FROM pay_docs
), found AS (
  SELECT doc_id, d -> '$.user_id' AS u, d -> '$.shop_id' AS s, d -> '$.time_stamp' AS t, d -> '$.note' AS n
  FROM parsed
)
SELECT doc_id, CASE WHEN json_type(u) <> 'NULL' THEN u ->> '$' END AS user_id,
       CASE WHEN json_type(s) <> 'NULL' THEN s ->> '$' END AS shop_id,
       CASE WHEN json_type(t) <> 'NULL' THEN t ->> '$' END AS time_stamp,
       CASE WHEN json_type(n) <> 'NULL' THEN n ->> '$' END AS note
FROM found

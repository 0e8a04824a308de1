-- User and shop ids of every payment document restored as integers.
SELECT doc_id,
       CASE CASE json_type(doc, '$.user_id')
  WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
  WHEN 'DOUBLE' THEN 'number' WHEN 'HUGEINT' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean'
  WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END WHEN 'number' THEN CASE WHEN TRY_CAST(json_extract_string(doc, '$.user_id') AS DECIMAL(38,18)) = floor(TRY_CAST(json_extract_string(doc, '$.user_id') AS DECIMAL(38,18))) AND TRY_CAST(json_extract_string(doc, '$.user_id') AS DOUBLE) = floor(TRY_CAST(json_extract_string(doc, '$.user_id') AS DOUBLE)) AND TRY_CAST(json_extract_string(doc, '$.user_id') AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(json_extract_string(doc, '$.user_id') AS DECIMAL(38,18)) AS BIGINT) END WHEN 'string' THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.user_id')), '[+-]?\d+') OR regexp_full_match(trim(json_extract_string(doc, '$.user_id')), '[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+') THEN CASE WHEN TRY_CAST(trim(json_extract_string(doc, '$.user_id')) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.user_id')) AS DECIMAL(38,18))) AND TRY_CAST(trim(json_extract_string(doc, '$.user_id')) AS DOUBLE) = floor(TRY_CAST(trim(json_extract_string(doc, '$.user_id')) AS DOUBLE)) AND TRY_CAST(trim(json_extract_string(doc, '$.user_id')) AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(trim(json_extract_string(doc, '$.user_id')) AS DECIMAL(38,18)) AS BIGINT) END END END AS user_id,
       CASE CASE json_type(doc, '$.shop_id')
  WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
  WHEN 'DOUBLE' THEN 'number' WHEN 'HUGEINT' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean'
  WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END WHEN 'number' THEN CASE WHEN TRY_CAST(json_extract_string(doc, '$.shop_id') AS DECIMAL(38,18)) = floor(TRY_CAST(json_extract_string(doc, '$.shop_id') AS DECIMAL(38,18))) AND TRY_CAST(json_extract_string(doc, '$.shop_id') AS DOUBLE) = floor(TRY_CAST(json_extract_string(doc, '$.shop_id') AS DOUBLE)) AND TRY_CAST(json_extract_string(doc, '$.shop_id') AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(json_extract_string(doc, '$.shop_id') AS DECIMAL(38,18)) AS BIGINT) END WHEN 'string' THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.shop_id')), '[+-]?\d+') OR regexp_full_match(trim(json_extract_string(doc, '$.shop_id')), '[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+') THEN CASE WHEN TRY_CAST(trim(json_extract_string(doc, '$.shop_id')) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.shop_id')) AS DECIMAL(38,18))) AND TRY_CAST(trim(json_extract_string(doc, '$.shop_id')) AS DOUBLE) = floor(TRY_CAST(trim(json_extract_string(doc, '$.shop_id')) AS DOUBLE)) AND TRY_CAST(trim(json_extract_string(doc, '$.shop_id')) AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(TRY_CAST(trim(json_extract_string(doc, '$.shop_id')) AS DECIMAL(38,18)) AS BIGINT) END END END AS shop_id,
       CASE WHEN json_type(doc, '$.time_stamp') = 'VARCHAR' THEN json_extract_string(doc, '$.time_stamp') END AS time_stamp
FROM pay_docs

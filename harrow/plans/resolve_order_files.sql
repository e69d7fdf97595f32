-- Ingest requests checked, with each accepted file URL split into bucket, object and parent folder.
WITH r AS (
  SELECT request_id, body,
         coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_obj
  FROM api_requests WHERE function_name = 'order_ingest'
), f AS (
  SELECT request_id, body, is_obj,
         CASE WHEN is_obj AND json_type(body, '$.fileURL') = 'VARCHAR'
              THEN replace(json_extract_string(body, '$.fileURL'), 'gs://', '') END AS stripped,
         CASE WHEN is_obj THEN json_type(body, '$.orderId') END AS id_type,
         CASE WHEN is_obj THEN json_type(body, '$.version') END AS version_type,
         CASE WHEN is_obj THEN json_extract_string(body, '$.orderId') END AS id_text,
         CASE WHEN is_obj THEN json_extract_string(body, '$.version') END AS version_text
  FROM r
), v AS (
  SELECT *,
         CASE WHEN id_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id_text AS BIGINT)
              WHEN id_type = 'VARCHAR' AND regexp_full_match(id_text, '[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS order_id,
         CASE WHEN version_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(version_text AS BIGINT)
              WHEN version_type = 'VARCHAR' AND regexp_full_match(version_text, '[0-9]+') THEN TRY_CAST(version_text AS BIGINT) END AS version_id
  FROM f
), checked AS (
  SELECT *,
         CASE WHEN NOT is_obj OR NOT json_exists(body, '$.fileURL') THEN 'Invalid request/fileURL'
              WHEN stripped IS NULL THEN 'fileURL is not a string'
              WHEN strpos(stripped, '/') = 0 THEN 'fileURL has no object name'
              WHEN id_type IS NULL OR id_type = 'NULL' THEN 'orderId is missing'
              WHEN order_id IS NULL THEN 'orderId is not an integer'
              WHEN version_type IS NULL OR version_type = 'NULL' THEN 'version is missing'
              WHEN version_id IS NULL THEN 'version is not an integer' END AS reason
  FROM v
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN order_id END AS order_id,
       CASE WHEN reason IS NULL THEN version_id END AS version,
       CASE WHEN reason IS NULL THEN
         CASE WHEN NOT json_exists(body, '$.monthYear') THEN '' ELSE json_extract_string(body, '$.monthYear') END END AS month_year,
       CASE WHEN reason IS NULL THEN substr(stripped, 1, strpos(stripped, '/') - 1) END AS bucket,
       CASE WHEN reason IS NULL THEN substr(stripped, strpos(stripped, '/') + 1) END AS object_name,
       CASE WHEN reason IS NULL THEN regexp_extract(substr(stripped, strpos(stripped, '/') + 1), '^(.*)/[^/]*$', 1) END AS file_path
FROM checked

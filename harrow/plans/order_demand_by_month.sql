-- Ordered quantity per month, store and code over the files of all accepted ingest requests.
WITH accepted AS (
  SELECT request_id, json_extract_string(body, '$.fileURL') AS file_url,
         CASE WHEN NOT json_exists(body, '$.monthYear') THEN '' ELSE json_extract_string(body, '$.monthYear') END AS month_year
  FROM api_requests
  WHERE function_name = 'order_ingest'
    AND coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)
    AND json_type(body, '$.fileURL') = 'VARCHAR'
    AND strpos(replace(json_extract_string(body, '$.fileURL'), 'gs://', ''), '/') > 0
    AND (json_type(body, '$.orderId') IN ('BIGINT', 'UBIGINT') OR (json_type(body, '$.orderId') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(body, '$.orderId'), '[0-9]+')))
    AND (json_type(body, '$.version') IN ('BIGINT', 'UBIGINT') OR (json_type(body, '$.version') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(body, '$.version'), '[0-9]+')))
)
SELECT a.month_year AS MonthYear, o.StoreNumber, o.ExternalCode,
       CAST(count(DISTINCT a.request_id) AS BIGINT) AS batches, CAST(sum(o.SumOfTotalQty) AS BIGINT) AS quantity
FROM accepted a JOIN order_files o ON o.file_url = a.file_url
GROUP BY 1, 2, 3

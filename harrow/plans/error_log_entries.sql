-- One error log row per distinct error event, numbered in seq order.
SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS ErrorID, RunId, object_name AS ObjectName,
       error_code AS ErrorCode, message AS ErrorDescription, ts AS ErrorGenerationTime, false AS IsModified
FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS copy FROM run_events WHERE kind = 'error')
WHERE copy = 1

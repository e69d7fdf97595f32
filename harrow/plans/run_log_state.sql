-- The run log folded from run events: one row per started run.
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS copy FROM run_events) WHERE copy = 1
), starts AS (
  SELECT RunId, min(seq) AS first_seq,
         arg_min(ts, seq) AS ts, arg_min(row_count, seq) AS row_count, arg_min(pipeline_name, seq) AS pipeline_name
  FROM ev WHERE kind = 'start' GROUP BY RunId
), ends AS (
  SELECT RunId, arg_max(kind, seq) AS kind, arg_max(ts, seq) AS ts
  FROM ev WHERE kind IN ('complete', 'fail') GROUP BY RunId
), fails AS (
  SELECT RunId, string_agg(message, ' | ' ORDER BY seq) AS msg
  FROM ev WHERE kind = 'fail' AND message IS NOT NULL GROUP BY RunId
)
SELECT CAST(row_number() OVER (ORDER BY s.first_seq) AS BIGINT) AS LogTaskID,
       s.RunId, s.pipeline_name AS TableName, s.ts AS StartTimeDW, s.row_count AS TotalRowsInsertedDW,
       CASE e.kind WHEN 'complete' THEN 'Completed' WHEN 'fail' THEN 'Failed' ELSE 'In-progress' END AS FeedStatusDW,
       e.ts AS EndTimeDW, f.msg AS ErrorDescription
FROM starts s LEFT JOIN ends e ON s.RunId = e.RunId LEFT JOIN fails f ON s.RunId = f.RunId

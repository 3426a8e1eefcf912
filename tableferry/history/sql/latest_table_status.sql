WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_schema, table_name ORDER BY started_at, job_id) AS turn
    FROM (SELECT DISTINCT * FROM run_results)
),
marked AS (
    SELECT *, max(turn) FILTER (status = 'success') OVER (PARTITION BY source_schema, table_name) AS success_turn
    FROM numbered
)
SELECT source_schema, table_name, count(*) AS runs, arg_max(job_id, turn) AS last_job_id,
       arg_max(status, turn) AS last_status, arg_max(started_at, turn) AS last_started_at,
       max(started_at) FILTER (status = 'success') AS last_success_at,
       count(*) FILTER (status = 'failed' AND turn > coalesce(success_turn, 0)) AS failures_since_success
FROM marked
GROUP BY ALL

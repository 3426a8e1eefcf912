SELECT job_id, count(*) AS total_tables, count(*) FILTER (status = 'success') AS successful,
       count(*) FILTER (status <> 'success') AS failed, count(*) FILTER (attempts > 1) AS retried,
       coalesce(sum(source_rows) FILTER (status = 'success'), 0)::BIGINT AS rows_moved,
       min(started_at) AS first_start, max(ended_at) AS last_end,
       (epoch_us(last_end) - epoch_us(first_start)) / 1e6 AS duration_seconds
FROM (SELECT DISTINCT * FROM run_results)
GROUP BY job_id

SELECT DISTINCT *, left(error_text, 200) AS error_short,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       CASE WHEN duration_seconds > 0 THEN source_rows / duration_seconds END AS rows_per_second
FROM run_results

WITH runs AS (SELECT DISTINCT * FROM run_results WHERE ended_at > started_at),
loads AS (
    SELECT instant, sum(coalesce(connections, 1))::BIGINT AS held, count(*) AS active_runs
    FROM (SELECT DISTINCT started_at AS instant FROM runs) JOIN runs ON started_at <= instant AND instant < ended_at
    GROUP BY instant
)
SELECT instant::DATE AS run_day, held AS peak_connections, instant AS peak_at, active_runs
FROM loads
QUALIFY row_number() OVER (PARTITION BY run_day ORDER BY held DESC, instant) = 1

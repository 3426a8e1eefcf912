WITH asked AS (
    SELECT 'measured' AS plan_name, coalesce(min(log_id), 0)::HUGEINT AS lo,
           coalesce(max(log_id), 1000000)::HUGEINT AS hi, 12 AS wanted
    FROM src_activity
    UNION ALL
    SELECT 'default', 0, 10000000, 20
),
planned AS (
    SELECT plan_name, least(wanted, greatest(hi - lo, 1))::INT AS n, (hi - lo) // n AS stride,
           lo + (hi - lo - n * stride + 1) // 2 AS origin
    FROM asked
),
ranges AS (
    SELECT plan_name, i::INT AS split_no,
           CASE WHEN i > 0 THEN origin + i * stride END::BIGINT AS range_from,
           CASE WHEN i < n - 1 THEN origin + (i + 1) * stride END::BIGINT AS range_to
    FROM (SELECT *, unnest(range(n)) AS i FROM planned)
)
SELECT *, (
    SELECT count(*) FROM src_activity
    WHERE CASE WHEN log_id IS NULL THEN split_no = 0
               ELSE coalesce(log_id >= range_from, true) AND coalesce(log_id < range_to, true) END
) AS row_count
FROM ranges

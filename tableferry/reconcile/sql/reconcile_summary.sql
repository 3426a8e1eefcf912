SELECT table_schema, count(*) AS checked,
       count(*) FILTER (status = 'MATCH') AS matches, count(*) FILTER (status = 'EMPTY') AS both_empty,
       count(*) FILTER (status = 'MISMATCH') AS mismatches, count(*) FILTER (status = 'NOT_IN_LAKE') AS missing,
       count(*) FILTER (status = 'ERROR') AS errors,
       sum(source_rows)::BIGINT AS source_total, coalesce(sum(lake_rows), 0)::BIGINT AS lake_total,
       source_total - lake_total AS diff,
       100 * matches / nullif(matches + mismatches + missing, 0) AS success_pct,
       mismatches + missing + errors > 0 AS has_issues
FROM ({{tableferry.reconcile/reconcile_source_lake}})
GROUP BY table_schema

SELECT lower(c.table_schema) AS table_schema, count(*) FILTER (status <> 'EXTRA') AS checked,
       count(*) FILTER (status = 'MATCH') AS matches, count(*) FILTER (status = 'EMPTY') AS both_empty,
       count(*) FILTER (status = 'MISMATCH') AS mismatches, count(*) FILTER (status = 'NOT_IN_WAREHOUSE') AS missing,
       count(*) FILTER (status = 'ERROR') AS errors, count(*) FILTER (status = 'EXTRA') AS extra,
       coalesce(sum(source_rows), 0)::BIGINT AS source_total,
       coalesce(sum(warehouse_rows) FILTER (status <> 'EXTRA'), 0)::BIGINT AS warehouse_total,
       source_total - warehouse_total AS diff,
       100 * matches / nullif(matches + mismatches + missing, 0) AS success_pct,
       mismatches + missing + errors > 0 AS has_issues
FROM ({{tableferry.reconcile/reconcile_source_warehouse}}) c
GROUP BY lower(c.table_schema)

WITH compared AS (
    {{tableferry.reconcile/reconcile_lake_warehouse}}
    UNION ALL
    SELECT lake_schema[:-6], table_name, row_count, NULL, NULL, 'MISSING_DATA'
    FROM lake_tables l
    WHERE ends_with(lake_schema, '_glue') AND NOT EXISTS (
        FROM wh_tables w WHERE lake_schema = lower(table_schema) || '_glue' AND l.table_name = lower(w.table_name)
    )
)
SELECT lower(table_schema) AS table_schema, count(*) AS checked,
       count(*) FILTER (status = 'MATCH') AS matches, count(*) FILTER (status = 'EMPTY') AS both_empty,
       count(*) FILTER (status = 'MISMATCH') AS mismatches, count(*) FILTER (status = 'MISSING_DATA') AS missing,
       count(*) FILTER (status = 'ERROR') AS errors,
       coalesce(sum(lake_rows), 0)::BIGINT AS lake_total, coalesce(sum(warehouse_rows), 0)::BIGINT AS warehouse_total,
       lake_total - warehouse_total AS diff,
       100 * matches / nullif(matches + mismatches + missing, 0) AS success_pct,
       mismatches + missing + errors > 0 AS has_issues
FROM compared
GROUP BY 1

SELECT coalesce(s.table_schema, lower_schema) AS table_schema, coalesce(s.table_name, lower_name) AS table_name,
       row_count AS source_rows, warehouse_rows, source_rows - warehouse_rows AS diff,
       CASE WHEN diff IS NULL THEN NULL WHEN source_rows > 0 THEN 100 * diff::DOUBLE / source_rows
            ELSE 0 END AS pct_diff,
       CASE WHEN s.table_name IS NULL THEN 'EXTRA' WHEN lower_name IS NULL THEN 'NOT_IN_WAREHOUSE'
            WHEN warehouse_rows IS NULL THEN 'ERROR' WHEN source_rows = 0 AND warehouse_rows = 0 THEN 'EMPTY'
            WHEN diff = 0 THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM ({{tableferry.schema/stats_row_counts}}) s
FULL JOIN ({{tableferry.reconcile/warehouse_tables_once}})
    ON lower_schema = lower(s.table_schema) AND lower_name = lower(s.table_name)

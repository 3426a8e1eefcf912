SELECT table_schema, s.table_name, s.row_count AS source_rows, l.row_count AS lake_rows,
       source_rows - lake_rows AS diff,
       CASE WHEN lake_schema IS NULL THEN 'NOT_IN_LAKE' WHEN lake_rows IS NULL THEN 'ERROR'
            WHEN source_rows = 0 AND lake_rows = 0 THEN 'EMPTY' WHEN diff = 0 THEN 'MATCH'
            ELSE 'MISMATCH' END AS status
FROM ({{tableferry.schema/stats_row_counts}}) s
LEFT JOIN lake_tables l ON lake_schema = lower(table_schema) || '_glue' AND l.table_name = lower(s.table_name)

SELECT table_schema, w.table_name, row_count AS lake_rows, table_rows AS warehouse_rows,
       lake_rows - warehouse_rows AS diff,
       CASE WHEN diff IS NULL THEN 'ERROR' WHEN lake_rows = 0 AND warehouse_rows = 0 THEN 'EMPTY'
            WHEN diff = 0 THEN 'MATCH' WHEN warehouse_rows = 0 AND lake_rows > 0 THEN 'MISSING_DATA'
            ELSE 'MISMATCH' END AS status
FROM wh_tables w
LEFT JOIN lake_tables l ON lake_schema = lower(table_schema) || '_glue' AND l.table_name = lower(w.table_name)

WITH table_keys AS (
    SELECT table_schema, table_name, first(key_columns ORDER BY key_width, constraint_name) AS key_columns
    FROM (
        SELECT table_schema, table_name, constraint_name,
               string_agg(column_name, ',' ORDER BY ordinal_position) AS key_columns, count(*) AS key_width
        FROM ({{tableferry.schema/primary_key_parts}})
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT table_schema, table_name, verdict,
       CASE WHEN blockers <> '' THEN NULL
            WHEN verdict IN ('NOT_EXTRACTED', 'LAKE_UNKNOWN', 'EXTRACT_DIFFERS') THEN 'migrate-table'
            WHEN verdict = 'WAREHOUSE_UNKNOWN' THEN 'validate'
            WHEN verdict = 'NOT_LOADED' OR warehouse_rows = 0 THEN if(lake_rows > 200000, 'reload', 'append')
            WHEN verdict = 'LOAD_SHORT' THEN if(key_columns IS NULL, 'resume-keyless', 'resume-by-key')
            ELSE if(key_columns IS NULL, 'reload', 'mirror') END AS command,
       key_columns,
       CASE WHEN command = 'migrate-table' THEN source_rows WHEN command = 'validate' THEN 0
            WHEN command = 'reload' THEN lake_rows
            WHEN command IS NOT NULL THEN abs(lake_rows - coalesce(warehouse_rows, 0)) END AS rows_to_move,
       blockers
FROM ({{tableferry.reconcile/reconcile_three_way}})
JOIN ({{tableferry.schema/preflight_check}}) USING (table_schema, table_name)
LEFT JOIN table_keys USING (table_schema, table_name)
WHERE verdict <> 'OK'

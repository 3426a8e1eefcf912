SELECT table_schema, table_name, source_rows, lake_rows, warehouse_rows,
       CASE WHEN status = 'NOT_IN_LAKE' THEN 'NOT_EXTRACTED' WHEN lake_rows IS NULL THEN 'LAKE_UNKNOWN'
            WHEN lake_rows <> source_rows THEN 'EXTRACT_DIFFERS' WHEN lower_name IS NULL THEN 'NOT_LOADED'
            WHEN warehouse_rows IS NULL THEN 'WAREHOUSE_UNKNOWN' WHEN warehouse_rows < lake_rows THEN 'LOAD_SHORT'
            WHEN warehouse_rows > lake_rows THEN 'LOAD_SURPLUS' ELSE 'OK' END AS verdict
FROM ({{tableferry.reconcile/reconcile_source_lake}})
LEFT JOIN ({{tableferry.reconcile/warehouse_tables_once}})
    ON lower_schema = lower(table_schema) AND lower_name = lower(table_name)

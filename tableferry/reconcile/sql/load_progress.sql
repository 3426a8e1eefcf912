SELECT lake_schema, table_name, row_count AS lake_rows,
       CASE WHEN lower_name IS NULL THEN 0 ELSE warehouse_rows END AS loaded_rows,
       lake_rows - loaded_rows AS missing_rows, 100 * loaded_rows::DOUBLE / lake_rows AS pct_complete,
       CASE WHEN loaded_rows IS NULL THEN 'UNKNOWN' WHEN loaded_rows = 0 THEN 'NOT_STARTED'
            WHEN missing_rows = 0 THEN 'COMPLETE' WHEN missing_rows < 0 THEN 'SURPLUS'
            ELSE 'PARTIAL' END AS load_state,
       CASE WHEN missing_rows < 0 THEN 0 ELSE missing_rows / 10000 END AS min_minutes,
       CASE WHEN missing_rows < 0 THEN 0 ELSE missing_rows / 5000 END AS max_minutes
FROM lake_tables
LEFT JOIN ({{tableferry.reconcile/warehouse_tables_once}})
    ON lower_schema || '_glue' = lake_schema AND lower_name = table_name
WHERE ends_with(lake_schema, '_glue') AND row_count > 0

SELECT lake_schema, table_name, row_count AS lake_rows,
       CASE WHEN row_count <= 200000 THEN 'small' ELSE 'large' END AS size_class
FROM lake_tables
JOIN ({{tableferry.reconcile/warehouse_tables_once}}) ON lower_schema || '_glue' = lake_schema AND lower_name = table_name
WHERE row_count > 0 AND warehouse_rows = 0

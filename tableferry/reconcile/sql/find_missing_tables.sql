WITH expected AS (
    SELECT table_schema, t.table_name AS spelling, lower(table_schema) || '_glue' AS lake_schema,
           lower(t.table_name) AS table_name
    FROM cat_tables t
    WHERE table_type = 'BASE TABLE'
)
SELECT 'MISSING' AS finding, table_schema AS schema_name, spelling AS table_name
FROM expected ANTI JOIN lake_tables USING (lake_schema, table_name)
UNION ALL
SELECT 'EXTRA', lake_schema, table_name
FROM lake_tables ANTI JOIN expected USING (lake_schema, table_name)
WHERE ends_with(lake_schema, '_glue')

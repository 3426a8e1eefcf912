WITH paired AS (
    SELECT DISTINCT c.table_schema, c.table_name, column_names
    FROM cat_columns c
    JOIN lake_tables l ON lake_schema = lower(c.table_schema) || '_glue' AND l.table_name = lower(c.table_name)
    WHERE column_names IS NOT NULL
),
listed AS (
    SELECT table_schema, table_name, lower(column_name) AS name, ordinal_position AS at_source, NULL AS in_lake
    FROM cat_columns SEMI JOIN paired USING (table_schema, table_name)
    UNION ALL
    SELECT table_schema, table_name, unnest(column_names), NULL, generate_subscripts(column_names, 1)
    FROM paired
),
placed AS (
    SELECT table_schema, table_name, name, min(at_source) AS at_source, min(in_lake) AS in_lake
    FROM listed
    WHERE name NOT IN ('migrated_at', 'source_schema')
    GROUP BY table_schema, table_name, name
)
SELECT table_schema, table_name, name AS column_name, CASE WHEN in_lake IS NULL THEN 'ADDED' ELSE 'DROPPED' END AS drift
FROM placed
WHERE at_source IS NULL OR in_lake IS NULL
UNION ALL
SELECT table_schema, table_name, name, 'MOVED'
FROM placed
WHERE at_source IS NOT NULL AND in_lake IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_schema, table_name ORDER BY at_source)
     <> row_number() OVER (PARTITION BY table_schema, table_name ORDER BY in_lake)

WITH base AS (SELECT * FROM cat_tables WHERE table_type = 'BASE TABLE'),
named AS (
    SELECT table_schema, table_name, lower(column_name) AS lower_name, count(*) AS occurrences,
           string_agg(column_name, ',' ORDER BY column_name) AS spellings
    FROM cat_columns SEMI JOIN base USING (table_schema, table_name)
    GROUP BY ALL
)
SELECT 'TABLE' AS kind, table_schema, min(base.table_name) AS table_name, lower(base.table_name) AS lower_name,
       count(*) AS occurrences, string_agg(base.table_name, ',' ORDER BY base.table_name) AS spellings
FROM base
GROUP BY table_schema, lower_name
HAVING count(*) > 1
UNION ALL
SELECT 'COLUMN', * FROM named WHERE occurrences > 1
UNION ALL
SELECT 'AUDIT', * FROM named WHERE lower_name IN ('migrated_at', 'source_schema')

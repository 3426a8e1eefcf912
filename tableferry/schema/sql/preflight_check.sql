WITH sized AS ({{tableferry.schema/sized_tables}}),
clashes AS ({{tableferry.schema/name_collisions}}),
mapped AS ({{tableferry.schema/map_column_types}}),
findings AS (
    SELECT table_schema, table_name, 1 AS place, 'NO_COLUMNS' AS finding
    FROM sized ANTI JOIN cat_columns USING (table_schema, table_name)
    UNION
    SELECT table_schema, table_name, 2, 'TABLE_CLASH'
    FROM sized QUALIFY count(*) OVER (PARTITION BY table_schema, lower(table_name)) > 1
    UNION
    SELECT table_schema, table_name, if(kind = 'COLUMN', 3, 4), kind || '_CLASH' FROM clashes WHERE kind <> 'TABLE'
    UNION
    SELECT table_schema, table_name, 5, 'UNKEYABLE'
    FROM mapped GROUP BY table_schema, table_name
    HAVING split_part(arg_min(target_type, ordinal_position), '(', 1) IN ('FLOAT', 'DOUBLE', 'JSON', 'VARBINARY')
    UNION
    SELECT table_schema, table_name, 6, 'LONG_TEXT'
    FROM ({{tableferry.schema/lossy_type_audit}}) WHERE risk IN ('UNLIMITED', 'WIDTH')
    UNION
    SELECT table_schema, table_name, 7, 'PRECISION' FROM ({{tableferry.schema/lossy_type_audit}}) WHERE risk = 'PRECISION'
    UNION
    SELECT table_schema, table_name, 8, 'UNKNOWN_TYPE'
    FROM mapped JOIN cat_columns USING (table_schema, table_name, ordinal_position)
    WHERE target_type = 'STRING'
      AND lower(data_type) NOT IN ('char', 'varchar', 'nchar', 'nvarchar', 'text', 'ntext', 'xml')
    UNION
    SELECT table_schema, table_name, 9, 'NO_PRIMARY_KEY'
    FROM sized ANTI JOIN ({{tableferry.schema/primary_key_parts}}) USING (table_schema, table_name)
    UNION
    SELECT table_schema, table_name, 10, 'UNSPLIT'
    FROM ({{tableferry.plans/catalog_split_plan}}) SEMI JOIN cat_columns USING (table_schema, table_name)
    WHERE split_column IS NULL AND row_count > 500000
)
SELECT table_schema, table_name,
       CASE WHEN min(place) <= 5 THEN 'BLOCKED' WHEN min(place) > 5 THEN 'REVIEW' ELSE 'READY' END AS readiness,
       coalesce(string_agg(finding, ',' ORDER BY place) FILTER (place <= 5), '') AS blockers,
       coalesce(string_agg(finding, ',' ORDER BY place) FILTER (place > 5), '') AS warnings
FROM sized LEFT JOIN findings USING (table_schema, table_name)
GROUP BY object_id, table_schema, table_name

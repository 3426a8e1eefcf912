WITH single AS (
    SELECT table_schema, table_name FROM cat_tables WHERE table_type = 'BASE TABLE'
    QUALIFY count(*) OVER (PARTITION BY lower(table_schema), lower(table_name)) = 1
),
declared AS (
    SELECT lower(table_schema) AS s, lower(table_name) AS t, c.column_name,
           CASE risk WHEN 'SIGN' THEN 'SMALLINT' WHEN 'PRECISION' THEN 'VARCHAR(26)'
                WHEN 'UNLIMITED' THEN 'VARCHAR(1048576)'
                WHEN 'WIDTH' THEN 'VARCHAR(' || least(if(lower(data_type) LIKE 'n%', 3, 1) * max_length::BIGINT, 1048576) || ')'
                ELSE target_type END AS kind
    FROM single JOIN cat_columns c USING (table_schema, table_name)
    JOIN ({{tableferry.schema/map_column_types}}) USING (table_schema, table_name, ordinal_position)
    LEFT JOIN ({{tableferry.schema/lossy_type_audit}}) USING (table_schema, table_name, ordinal_position)
),
held AS (SELECT *, lower(table_schema) AS s, lower(table_name) AS t FROM wh_columns),
listed AS (
    SELECT table_schema, table_name, column_name, 'ADDED' AS drift, 'ADD' AS verb, ' ' || kind AS rest
    FROM declared JOIN (SELECT DISTINCT table_schema, table_name, s, t FROM held) USING (s, t)
    UNION ALL
    SELECT table_schema, table_name, column_name, 'DROPPED', 'DROP', if(ordinal_position > 1, '', NULL)
    FROM held SEMI JOIN declared USING (s, t)
)
SELECT table_schema, table_name, lower(l.column_name) AS column_name, drift,
       'ALTER TABLE `' || replace(table_schema, '`', '``') || '`.`' || replace(table_name, '`', '``') || '` '
       || verb || ' COLUMN `' || replace(l.column_name, '`', '``') || '`' || rest || ';' AS ddl
FROM listed l
WHERE lower(l.column_name) NOT IN ('migrated_at', 'source_schema')
QUALIFY count(*) OVER (PARTITION BY table_schema, table_name, lower(l.column_name)) = 1

WITH definitions AS (
    SELECT table_schema, table_name, ordinal_position, '`' || replace(c.column_name, '`', '``') || '`' AS quoted,
           quoted || ' ' || target_type || CASE WHEN is_nullable = 'YES' THEN '' ELSE ' NOT NULL' END AS definition
    FROM cat_columns c
    JOIN ({{tableferry.schema/map_column_types}}) USING (table_schema, table_name, ordinal_position)
)
SELECT table_schema, table_name, count(definition) AS column_count,
       'CREATE TABLE IF NOT EXISTS `' || replace(table_schema, '`', '``') || '`.`' || replace(table_name, '`', '``')
       || E'` (\n  ' || string_agg(definition, E',\n  ' ORDER BY ordinal_position)
       || E',\n  `migrated_at` VARCHAR(64),\n  `source_schema` VARCHAR(255)\n) ENGINE=OLAP'
       || E'\nDUPLICATE KEY(' || arg_min(quoted, ordinal_position) || ')'
       || E'\nDISTRIBUTED BY HASH(' || arg_min(quoted, ordinal_position) || ') BUCKETS 10'
       || E'\nPROPERTIES (\n  "replication_num" = "1",\n  "compression" = "LZ4"\n);' AS ddl
FROM cat_tables LEFT JOIN definitions USING (table_schema, table_name)
WHERE table_type = 'BASE TABLE'
GROUP BY object_id, table_schema, table_name

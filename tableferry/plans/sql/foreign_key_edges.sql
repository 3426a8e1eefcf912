SELECT DISTINCT c.object_id AS child, p.object_id AS parent
FROM cat_keys k
JOIN cat_tables c ON c.table_schema = k.table_schema AND c.table_name = k.table_name
JOIN cat_tables p ON p.table_schema = k.ref_schema AND p.table_name = k.ref_table
WHERE c.table_type = 'BASE TABLE' AND p.table_type = 'BASE TABLE' AND c.object_id <> p.object_id

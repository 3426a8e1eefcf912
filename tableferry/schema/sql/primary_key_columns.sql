SELECT table_schema, table_name, constraint_name,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS key_columns, count(*) AS key_width
FROM cat_keys
WHERE starts_with(constraint_name, 'PK') AND length(constraint_name) > 2
GROUP BY ALL

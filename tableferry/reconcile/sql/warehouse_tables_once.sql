SELECT lower(table_schema) AS lower_schema, lower(table_name) AS lower_name, table_rows AS warehouse_rows
FROM wh_tables
QUALIFY row_number() OVER (PARTITION BY lower_schema, lower_name ORDER BY table_schema DESC, table_name DESC) = 1

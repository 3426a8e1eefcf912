SELECT t.table_schema, t.table_name,
       lower(coalesce(
           arg_min(column_name, ordinal_position) FILTER (regexp_matches(lower(column_name), 'create|date|time')),
           arg_min(column_name, ordinal_position)
       )) AS day_column,
       row_count, day_column IS NOT NULL AND row_count > 1000 AS by_day
FROM ({{tableferry.schema/sized_tables}}) t
LEFT JOIN cat_columns c ON c.table_schema = t.table_schema AND c.table_name = t.table_name
    AND lower(data_type) IN ('date', 'datetime', 'datetime2', 'smalldatetime')
GROUP BY object_id, t.table_schema, t.table_name, row_count

WITH sized AS (
    SELECT t.table_schema, t.table_name, row_count, count(column_name) AS candidate_count,
           arg_min(column_name, ordinal_position) AS split_column
    FROM ({{tableferry.schema/sized_tables}}) t
    LEFT JOIN cat_columns c ON c.table_schema = t.table_schema AND c.table_name = t.table_name
        AND lower(data_type) IN ('int', 'bigint', 'smallint', 'tinyint')
    GROUP BY object_id, t.table_schema, t.table_name, row_count
)
SELECT *, CASE WHEN split_column IS NULL THEN 1 ELSE {{tableferry.plans/split_count}} END AS num_splits,
       least(greatest(num_splits, 4), 32) AS writers
FROM sized

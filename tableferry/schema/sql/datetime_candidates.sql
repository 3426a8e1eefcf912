SELECT table_schema, table_name, ordinal_position, column_name,
       row_number() OVER (PARTITION BY table_schema, table_name ORDER BY ordinal_position)::INT AS candidate_rank
FROM cat_columns
WHERE lower(data_type) IN ('datetime', 'datetime2', 'date')
  AND column_name IN ('CreatedAt', 'UpdatedAt', 'created_at', 'updated_at', 'CreateDate', 'ModifiedDate')

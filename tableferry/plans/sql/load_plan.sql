SELECT lake_schema, table_name, row_count,
       CASE WHEN row_count < 100000 THEN 'small' WHEN row_count <= 1000000 THEN 'medium' ELSE 'large' END AS size_class,
       CASE size_class WHEN 'small' THEN 2000 WHEN 'medium' THEN 5000 ELSE 10000 END AS batch_size,
       CASE size_class WHEN 'small' THEN 1 WHEN 'medium' THEN 2 ELSE 4 END AS writers,
       writers * (row_count // (writers * batch_size) + 1) AS est_batches,
       row_count / 50000 AS min_minutes, row_count / 30000 AS max_minutes
FROM lake_tables
WHERE row_count > 0

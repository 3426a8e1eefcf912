SELECT t.object_id, table_schema, table_name, coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM cat_tables t LEFT JOIN cat_partitions p ON p.object_id = t.object_id AND index_id IN (0, 1)
WHERE table_type = 'BASE TABLE'
GROUP BY ALL

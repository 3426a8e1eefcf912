SELECT table_schema, table_name, sum(row_count)::BIGINT AS row_count, count(*) AS partition_count
FROM cat_tables JOIN cat_partitions USING (object_id)
WHERE table_type = 'BASE TABLE' AND index_id IN (0, 1)
GROUP BY object_id, table_schema, table_name

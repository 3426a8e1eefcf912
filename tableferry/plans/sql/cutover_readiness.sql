SELECT group_id, count(*) AS group_tables,
       count(*) FILTER (verdict IS DISTINCT FROM 'OK') AS open_tables,
       coalesce(sum(row_count) FILTER (verdict IS DISTINCT FROM 'OK'), 0)::BIGINT AS open_rows,
       open_tables = 0 AS is_ready
FROM ({{tableferry.plans/cutover_groups}})
JOIN ({{tableferry.schema/sized_tables}}) USING (table_schema, table_name)
LEFT JOIN ({{tableferry.reconcile/reconcile_three_way}}) USING (table_schema, table_name)
GROUP BY group_id

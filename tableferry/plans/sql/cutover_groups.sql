WITH RECURSIVE edges AS ({{tableferry.plans/foreign_key_edges}}),
sized AS ({{tableferry.schema/sized_tables}}),
links(one, other) AS (SELECT child, parent FROM edges UNION SELECT parent, child FROM edges),
labels(object_id, label) AS (
    SELECT object_id, object_id FROM sized
    UNION
    SELECT other, label FROM labels JOIN links ON one = object_id WHERE label < other
)
SELECT table_schema, table_name, group_id, count(*) OVER (PARTITION BY group_id) AS group_tables,
       sum(row_count) OVER (PARTITION BY group_id)::BIGINT AS group_rows
FROM sized JOIN (SELECT object_id, min(label) AS group_id FROM labels GROUP BY ALL) USING (object_id)

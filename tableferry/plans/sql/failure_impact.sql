WITH RECURSIVE edges AS ({{tableferry.plans/foreign_key_edges}}),
broken AS (
    SELECT object_id
    FROM cat_tables t
    JOIN ({{tableferry.history/latest_table_status}}) s ON source_schema = table_schema AND s.table_name = t.table_name
    WHERE table_type = 'BASE TABLE' AND last_status = 'failed'
),
affected(object_id, hops, cause_object_id) USING KEY (object_id) AS (
    SELECT object_id, 0, object_id FROM broken
    UNION ALL
    SELECT child, min(hops) + 1, min(cause_object_id)
    FROM affected JOIN edges ON parent = object_id
    WHERE child NOT IN (SELECT object_id FROM recurring.affected)
    GROUP BY child
)
SELECT table_schema, table_name, hops, cause_object_id
FROM affected JOIN cat_tables USING (object_id)

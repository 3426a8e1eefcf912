WITH RECURSIVE edges AS ({{tableferry.plans/foreign_key_edges}}),
reach(origin, reached) AS (
    SELECT child, parent FROM edges
    UNION
    SELECT origin, parent FROM reach JOIN edges ON child = reached
),
blocked AS (SELECT origin FROM reach WHERE reached IN (SELECT origin FROM reach WHERE origin = reached)),
depths(node, depth) AS (
    SELECT object_id, 0 FROM cat_tables WHERE object_id NOT IN (SELECT child FROM edges)
    UNION
    SELECT child, depth + 1 FROM depths JOIN edges ON parent = node WHERE child NOT IN (SELECT origin FROM blocked)
)
SELECT table_schema, table_name, (SELECT count(*) FROM edges WHERE child = object_id) AS parent_count,
       object_id IN (SELECT origin FROM blocked) AS is_blocked,
       (SELECT max(depth) FROM depths WHERE node = object_id) AS wave
FROM cat_tables
WHERE table_type = 'BASE TABLE'

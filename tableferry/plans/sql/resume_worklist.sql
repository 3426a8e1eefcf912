WITH listed AS (
    SELECT table_schema, table_name, row_number() OVER (PARTITION BY table_schema ORDER BY table_name) AS list_position,
           EXISTS (
               SELECT 1 FROM run_results r
               WHERE source_schema = table_schema AND r.table_name = t.table_name
                 AND status = 'success' AND NOT lake_only
           ) AS is_done
    FROM cat_tables t
    WHERE table_type = 'BASE TABLE'
)
SELECT *, min(table_name) FILTER (NOT is_done) OVER (PARTITION BY table_schema) AS resume_from,
       bool_or(NOT is_done) OVER (PARTITION BY table_schema ORDER BY list_position) AS will_run
FROM listed

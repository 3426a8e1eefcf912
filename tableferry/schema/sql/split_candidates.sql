WITH candidates AS (
    SELECT table_schema, table_name, ordinal_position, column_name,
           EXISTS (
               SELECT 1 FROM ({{tableferry.schema/primary_key_parts}}) k
               WHERE k.table_schema = c.table_schema AND k.table_name = c.table_name AND k.column_name = c.column_name
                 AND k.ordinal_position = 1
           ) AS leads_key,
           c.is_nullable = 'YES' AS is_nullable
    FROM cat_columns c
    WHERE lower(data_type) IN ('int', 'bigint', 'smallint', 'tinyint')
)
SELECT *, row_number() OVER (
    PARTITION BY table_schema, table_name ORDER BY leads_key DESC, is_nullable, ordinal_position
)::INT AS candidate_rank
FROM candidates

WITH chosen AS (
    SELECT 'all' AS request, lake_schema, table_name
    FROM lake_tables WHERE lower(table_name) NOT IN ('audittrail', 'invoiceline')
    UNION ALL
    SELECT 'listed', lake_schema, table_name
    FROM lake_tables WHERE lower(table_name) IN ('branch', 'invoicehead', 'invoiceline', 'ghost')
),
remaining AS (
    SELECT * FROM chosen
    QUALIFY coalesce(
        table_name > min(table_name) FILTER (lower(table_name) = 'carrier') OVER (PARTITION BY request, lake_schema),
        true
    )
)
SELECT *, row_number() OVER (PARTITION BY request, lake_schema ORDER BY table_name) AS load_position
FROM remaining

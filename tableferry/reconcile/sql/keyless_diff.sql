SELECT *, CASE WHEN warehouse_copies = 0 THEN 'MISSING' WHEN source_copies = 0 THEN 'EXTRA'
               WHEN warehouse_copies < source_copies THEN 'SHORT' ELSE 'SURPLUS' END AS finding
FROM (
    SELECT * EXCLUDE (in_source), count(*) FILTER (in_source) AS source_copies,
           count(*) FILTER (NOT in_source) AS warehouse_copies
    FROM (
        SELECT *, true AS in_source FROM src_activity
        UNION ALL
        SELECT * EXCLUDE (migrated_at, source_schema), false FROM wh_activity
    )
    GROUP BY ALL
)
WHERE source_copies <> warehouse_copies

WITH versions AS (
    SELECT entry_no, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (migrated_at, source_schema) FROM wh_ledger)
    GROUP BY ALL
)
SELECT entry_no, count(*) AS copies, count(DISTINCT [migrated_at]) AS loads, versions,
       CASE WHEN versions > 1 THEN 'CHANGED_ROW' WHEN loads > 1 THEN 'REPEATED_LOAD' ELSE 'REPEATED_BATCH' END AS cause
FROM wh_ledger JOIN versions USING (entry_no)
GROUP BY entry_no, versions
HAVING count(*) > 1

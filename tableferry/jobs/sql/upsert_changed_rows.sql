WITH fresh AS (
    SELECT * FROM src_ledger
    WHERE coalesce(
        coalesce(updated_at, created_at) >= (SELECT max(coalesce(updated_at, created_at)) FROM wh_ledger), true
    )
)
SELECT *, CASE WHEN entry_no IN (SELECT entry_no FROM wh_ledger) THEN 'updated' ELSE 'inserted' END AS row_origin
FROM fresh
UNION ALL
SELECT * EXCLUDE (migrated_at, source_schema), 'kept' FROM wh_ledger ANTI JOIN fresh USING (entry_no)

SELECT *, true AS in_source FROM src_ledger
UNION ALL
SELECT * EXCLUDE (migrated_at, source_schema), false FROM wh_ledger

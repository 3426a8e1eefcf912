SELECT * FROM src_activity
EXCEPT ALL
SELECT * EXCLUDE (migrated_at, source_schema) FROM wh_activity

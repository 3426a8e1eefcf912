SELECT * FROM wh_activity WHERE migrated_at IS NULL OR migrated_at < (SELECT max(migrated_at) FROM wh_activity)

"""Jobs that modify the stores: migrating, loading, resuming and repairing tables."""

"""Table sources and sinks: databases, Spark catalogs and Parquet folders."""

"""Writers: partitioned files, keyed upsert tables and SQL databases."""

"""Output sinks: Parquet tables with atomic commits, and database tables."""

"""Data quality checks for rows that the load would silently drop, duplicate or corrupt."""

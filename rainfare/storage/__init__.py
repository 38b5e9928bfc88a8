"""Storage layer: Parquet folders, catalog tables and tables with atomic merges."""

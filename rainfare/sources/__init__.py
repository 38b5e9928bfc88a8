"""Readers that load Parquet, CSV, JSON and untyped text into the declared schemas."""

"""Data quality checks, audits and outlier detection."""

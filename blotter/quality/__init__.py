"""Data quality checks, metrics and cleansing for the export and its uploads."""

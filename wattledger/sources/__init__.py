"""Data sources: Parquet tables, delivered CSV files and the catalog site."""

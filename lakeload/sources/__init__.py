"""Readers and writers for CSV and Parquet folders, the raw zone, the catalog and query results."""

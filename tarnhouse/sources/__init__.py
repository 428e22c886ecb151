"""Ingest landing files, HTTP responses, archives and databases into raw Parquet tables."""

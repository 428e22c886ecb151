"""Idempotent Parquet writes, so jobs can be interrupted at any point and safely rerun."""

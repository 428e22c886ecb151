"""Structured Streaming jobs that incrementally update tables from sales and weather data.

Sales can arrive months late and must not be dropped, so no job uses a watermark. Aggregations keep
one state row per result row in RocksDB. State that is as large as the input is stored in tables
instead. Each micro-batch rewrites only the partitions it changes.
"""

"""Date-partitioned Parquet tables, the import log and scratch storage."""

"""Readers and writers: Parquet tables, the day-partitioned store, JSON files and JDBC."""

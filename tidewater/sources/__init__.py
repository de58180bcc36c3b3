"""Readers and writers: parquet tables, CSV, text, whole-file JSON, JDBC,
catalog SQL, keyed tables and partitioned sinks."""

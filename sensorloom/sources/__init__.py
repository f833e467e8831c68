"""Data sources and sinks: Parquet tables, uploaded files, topics and databases."""

"""Data sources and sinks: input tables, writable Parquet tables and relational databases."""

"""Readers and writers: Parquet tables, delimited extracts, JDBC."""

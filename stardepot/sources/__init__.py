"""Readers and writers: CSV files, Parquet tables with atomic publishing, JDBC."""

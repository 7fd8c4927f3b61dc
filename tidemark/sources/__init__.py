"""Readers and writers: Parquet folders, catalog tables and JDBC databases."""

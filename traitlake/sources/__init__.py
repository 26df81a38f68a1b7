"""Readers and writers: Parquet tables, upload files, JDBC tables, the Bronze layout."""

"""Readers and writers: Parquet tables, the order feed, files, JDBC and table stores."""

"""Readers and writers: Parquet tables, the Bronze stream, broker and JDBC sinks."""

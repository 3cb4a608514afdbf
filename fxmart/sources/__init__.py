"""Readers and writers: Parquet tables, the landing table, XML documents, HTTP and JDBC."""

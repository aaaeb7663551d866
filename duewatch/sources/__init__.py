"""Readers and writers for Parquet tables, workbooks, SQL databases, and published outputs."""

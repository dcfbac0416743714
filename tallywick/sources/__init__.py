"""Readers and writers for application logs, Parquet tables, TSV files and SQL databases."""

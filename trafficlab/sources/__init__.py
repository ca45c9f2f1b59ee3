"""Readers and writers: Parquet tables, landed text lines, TSV logs, generators."""

"""Readers and writers: the Parquet tables, landed CSV lines and CSV outputs."""

"""Readers and writers for log files, CSV exports, Parquet tables and published results."""

"""Readers and writers for CSV, JSON Lines and Parquet on any file system that Spark supports."""

"""Parquet table storage on any file system that Spark supports."""

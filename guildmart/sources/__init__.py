"""Parquet table I/O and shared scratch storage for jobs."""

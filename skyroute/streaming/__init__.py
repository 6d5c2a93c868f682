"""Structured Streaming jobs over extracts landing as Parquet files in a folder."""

"""Structured Streaming jobs over crawls and scrapes arriving as Parquet files."""

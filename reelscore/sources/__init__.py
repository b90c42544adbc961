"""Data sources and sinks: Parquet, text, zip archives and CSV."""

"""Data sources and storage: Parquet table folders, merge-on-read tables and the timing service."""

"""Weekly ingestion: fetch timing service responses, land them as partitions and load the raw tables."""

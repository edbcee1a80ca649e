"""Named Parquet tables, and the shared scratch space for intermediate results."""

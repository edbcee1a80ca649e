"""Lakehouse jobs for plant sensors and cloud audit logs, built on open-source Spark and Parquet."""

__version__ = "0.2.0"

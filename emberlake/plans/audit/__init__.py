"""Cloud audit logs: incremental ingestion, delivery validation, and activity and security reports."""

"""Data sources and their explicit schemas: landed tables, the message bus and audit log files."""

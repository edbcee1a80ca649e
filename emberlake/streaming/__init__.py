"""Streaming query lifecycle, idempotent sinks and stateful streaming operators."""

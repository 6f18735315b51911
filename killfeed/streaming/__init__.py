"""Structured Streaming versions of the ingest, counting and alerting jobs."""

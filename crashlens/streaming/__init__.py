"""Structured Streaming jobs over the report table: validated ingest and live hourly counts."""

"""Structured Streaming: incremental file ingest and live views."""

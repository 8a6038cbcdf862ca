"""Ingest, conform, store and report monthly taxi trip feeds with Spark."""

"""Structured Streaming forms of the batch jobs: ingestion, registries, heartbeats, delivery and counts."""

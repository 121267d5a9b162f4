"""Structured Streaming forms of ingest, registry, matching and archiving."""

"""Structured Streaming jobs over postings: validated ingest and keyed running aggregates."""

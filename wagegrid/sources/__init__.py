"""Readers for the posting tables, the CSV line exports, and CSV file sources and sinks."""

"""Continuous ingest of landed responses with Structured Streaming."""

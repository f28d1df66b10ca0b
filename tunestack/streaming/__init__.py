"""Structured Streaming ingestion of landed feed files."""

"""Structured Streaming services."""

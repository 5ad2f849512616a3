"""Structured Streaming versions of the studies."""

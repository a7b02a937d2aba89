"""Structured Streaming versions of signup attribution."""

"""Continuous jobs on arriving listings (Structured Streaming)."""

"""Structured Streaming versions of the change-driven jobs."""

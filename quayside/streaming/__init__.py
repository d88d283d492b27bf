"""Structured Streaming versions of the incremental jobs (hours, demand, current occurrences)."""

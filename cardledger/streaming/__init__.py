"""Structured Streaming jobs over arriving observations, entries, changes and pages."""

__all__ = [
]

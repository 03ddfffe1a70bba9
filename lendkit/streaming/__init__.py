"""Structured Streaming versions of application validation and decisions."""

__all__ = [
]

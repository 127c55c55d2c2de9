"""Structured Streaming jobs over arriving current-extract sales."""

__all__ = [
]

"""Text writers for job output."""

__all__ = []

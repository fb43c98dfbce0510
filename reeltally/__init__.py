"""Spark jobs for movie ratings and tags delivered as keyed JSON messages."""

__version__ = "0.1.0"

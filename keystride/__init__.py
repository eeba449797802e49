"""Resumable, key-ordered processing of very large tables on Spark."""

__version__ = "0.1.0"

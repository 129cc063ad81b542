"""Publish, ingest, maintain and analyse daily price bars with PySpark."""

__version__ = "0.1.0"

"""Ingest, clean, store and report on daily share prices with Spark."""

__version__ = "0.1.0"

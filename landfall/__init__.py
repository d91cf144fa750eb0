"""Spark pipelines for border arrival records: a star schema, its maintenance jobs, and downstream reports and models."""

__version__ = "0.1.0"

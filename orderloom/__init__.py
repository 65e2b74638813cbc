"""Ingestion, marts, data tests and analytics for a shop's order events, on Apache Spark."""

__version__ = "0.1.0"

"""Kubernetes audit analytics on Apache Spark: ingest, normalise, enrich, store and query audit events."""

__version__ = "0.1.0"

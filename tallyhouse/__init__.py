"""Spark jobs for sales feeds, text collections, XML event logs and user exports."""

__version__ = "0.1.0"

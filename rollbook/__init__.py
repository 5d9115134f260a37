"""Spark jobs that transform raw student record files into reconciled, report-ready tables."""

__version__ = "0.1.0"

"""Dimensional marts and reports from append-only business records, built on PySpark."""

__version__ = "0.1.0"

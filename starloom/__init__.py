"""Starloom turns messy flat-file exports into dimensional warehouses on Apache Spark."""

__version__ = "0.1.0"

"""A PySpark retail sales warehouse that loads raw CSV into a star schema for dashboard metrics."""

__version__ = "0.1.0"

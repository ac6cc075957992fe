"""Spark jobs for estimating colony size from hive sensor readings."""

__version__ = "0.1.0"

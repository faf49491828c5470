"""Spark jobs that take case reports and country indicators from raw files to published reports."""

__version__ = "0.1.0"

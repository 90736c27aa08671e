"""Nightly sales ETL on Apache Spark, with reporting and monitoring."""

__version__ = "0.1.0"

"""Ingest person records from web services, through topics, into files and tables on Spark."""

__version__ = "0.1.0"

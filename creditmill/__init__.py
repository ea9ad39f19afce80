"""Loan-portfolio ingestion, data quality and credit analytics on Apache Spark."""

__version__ = "0.1.0"

"""Spark pipelines for company filings, from raw archives to stock index revenue."""

__version__ = "0.1.0"

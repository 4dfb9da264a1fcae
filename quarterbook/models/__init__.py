"""Deterministic statistical models over the filings."""

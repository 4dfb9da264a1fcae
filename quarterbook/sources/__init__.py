"""Readers and writers for archives, text files, the member list and Parquet tables."""

"""Batch jobs that write tables and are safe to interrupt and restart."""

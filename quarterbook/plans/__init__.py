"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

Each ``<topic>_sql`` module is an independent reference implementation of ``<topic>`` in DuckDB
SQL. The tests compare the results of the two.
"""

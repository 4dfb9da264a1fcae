"""Transformations from DataFrames to DataFrames, free of any input or output path.

Most are lazy. Those that iterate, or use one result several times, store it with ``materialize``
and so run jobs when they are called.
"""

"""Operators that turn raw documents into training data for language models.

Nothing else in the library depends on this package. Each operator has its own module and takes
DataFrames; ``queries`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

All operators take and return DataFrames. An operator that adds columns replaces input columns of the same name and
passes every other column through unchanged. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data: scoring, deduplication, scans, mixing and sharding.

Nothing else in the library depends on this package. See ``README.md`` in this directory for documentation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and xxhash but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

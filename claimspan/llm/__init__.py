"""Operators that prepare text and vectors for training language models.

Nothing else in the library imports this subpackage. Unlike the claims jobs, most of its operators
run NumPy on the executors. That code is pickled by value with each task, so executors need NumPy,
PyArrow, xxhash, zstandard and tiktoken, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

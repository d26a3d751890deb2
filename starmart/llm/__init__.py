"""Operators that prepare text and embeddings for language model training. See this package's README.md."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

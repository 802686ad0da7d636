"""Operators that prepare training data for language models: deduplication, filtering, scoring, search and mixing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text corpora for language-model training: cleaning, deduplication, tokens and search."""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

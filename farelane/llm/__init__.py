"""Corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. Spark handles partitioning and
shuffles, and each task processes its rows in small batches with NumPy and Arrow.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
takes a DataFrame with an integer `doc_id` column and a `text` column, and ignores other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

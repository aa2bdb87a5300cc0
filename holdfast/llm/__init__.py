"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames; ``jobs`` applies them to the tables in a data directory. Documents
have the columns ``doc_id`` and ``text``. Nothing else in Holdfast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need Holdfast installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

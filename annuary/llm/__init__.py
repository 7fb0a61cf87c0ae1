"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, plus ``lang`` and ``source`` where
needed. Other columns never affect the result, regardless of their names. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

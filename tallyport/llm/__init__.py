"""Operators that turn a web crawl into training data for language models.

Operators take a DataFrame of documents with a ``text`` column, plus ``doc_id`` where a row key is
needed. Annotating operators preserve all rows and columns, overwriting any column that shares a
name with one they add. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

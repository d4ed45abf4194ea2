"""Operators that turn a corpus of documents into training data for language models.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Columns added by an
operator replace any input columns with the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with a ``text`` column and, where documents reference each other, an integer
``doc_id``. Unless documented otherwise, operators preserve all input rows and columns, and overwrite any input
column with the same name as an output column. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Operators that add
columns preserve all rows and other columns, but overwrite any column named like an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

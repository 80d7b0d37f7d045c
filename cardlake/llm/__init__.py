"""Operators that turn crawled documents into training data for language models.

Each module holds one operator with its own interface, and a thin job of
``(spark, tables_folder)`` that applies it to a whole table. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a web crawl into training data for language models.

Documents are DataFrames with `doc_id` (an integer) and `text`. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw web text into training data for language models.

Documents are rows with a `doc_id` and a `text`. Nothing else in Terrace depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

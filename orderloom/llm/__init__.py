"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they return one row per input row and preserve all input columns. Output
columns overwrite input columns of the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text corpora for language-model training: scoring, deduplication, mixing and encoding.

Unless documented otherwise, operators take a DataFrame with `doc_id` and `text` columns. Words are
delimited by ASCII whitespace, and null text is treated as an empty string.

Operators that add columns preserve all rows and other columns, and overwrite any existing column
with the same name. Operators that compare documents return only their own output columns. They drop
rows with a null ID and deduplicate by ID (see `frames.deduplicate_by_id`).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

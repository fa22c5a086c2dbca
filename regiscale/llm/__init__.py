"""Operators that prepare a corpus of documents for training language models.

Every operator takes a DataFrame with at least ``doc_id`` (an integer) and ``text``. Per-document operators append their
output columns to the input, overwriting columns of the same name. Cross-document operators return one row per input
row, keyed by ``corpus.DOC_KEY_COLUMNS``, and have a companion function that applies the result to the input.
``queries`` runs each operator on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

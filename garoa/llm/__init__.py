"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Those that
annotate documents return ``doc_id`` and their own columns. Those that drop or rewrite documents
return the input columns. In both cases, additional input columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, null text is treated as empty, text is never truncated, every input
row produces one output row even if it is a duplicate or has a null ``doc_id``, and empty input
produces an empty result. Reports ignore extra columns regardless of their names; filters pass
them through.
"""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

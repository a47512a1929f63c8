"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`, and handles
edge-case rows as described in `termlens.llm.documents`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

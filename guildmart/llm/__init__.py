"""Text corpus preprocessing for language-model training: filtering, deduplication, redaction and encoding.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and ignores any other columns, regardless of
their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

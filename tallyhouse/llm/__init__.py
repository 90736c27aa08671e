"""Text corpus preparation for LLM training: scanning, filtering, deduplication and packing.

Operators read ``doc_id`` and ``text`` from a DataFrame of documents. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

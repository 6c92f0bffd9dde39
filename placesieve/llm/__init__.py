"""Text preparation for language model training: filtering, deduplication, search, mixing and packing.

A *documents* table has an integer ``doc_id`` and a ``text`` column. The rest of the library doesn't depend on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language model training: filtering, deduplication and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and handles edge
cases the same way. Other columns are never read, regardless of name. Null text is treated as empty.
Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are assumed to be duplicates.
Texts are never truncated, and empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

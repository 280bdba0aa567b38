"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns and follows these conventions:

- Null text is treated as empty. Text is never truncated.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Every input row gets a result, including duplicates and rows with a null id. Document counts
  are deduplicated by id and text.
- Empty input produces an empty result with the usual schema.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

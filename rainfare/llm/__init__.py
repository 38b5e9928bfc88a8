"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string. Long texts are never truncated.
- A null ``doc_id`` is preserved and sorts last when ids are compared.
- Every row is a separate document, including duplicate ids and fully duplicate rows.
- Extra columns may have any name and contain nulls. Operators that report on documents drop
  them, and operators that return documents pass them through unchanged.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

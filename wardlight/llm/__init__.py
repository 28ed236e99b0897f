"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with an integer `doc_id`, a `text` and, where relevant, a `source`.
All operators follow these conventions and document any additional ones:

- Null text is treated as empty, and a null source is treated as a separate source.
- IDs may be duplicated or null. Every row is a document, and repeated rows are treated as duplicates.
- Extra columns never affect results, regardless of their names. Operators that return documents preserve them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the numeric libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

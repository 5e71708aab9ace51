"""Text preprocessing for language model training: cleaning, deduplication, scoring and packing.

Documents are rows with an integer `doc_id` and a `text` column. Every operator follows these rules:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Ids may be duplicated or null. When selecting the lowest id, nulls sort last.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of name. Columns added by an operator overwrite input
  columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

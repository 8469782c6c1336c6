"""Text preprocessing for language model training: deduplication, scoring, filtering, mixing and tokenization.

The operators share these conventions.

- A corpus has the columns `doc_id` and `text`. Null text is treated as an empty string, and text is
  never truncated, regardless of length.
- An operator that annotates documents returns one row per input row, including duplicates, and no rows
  for an empty table. Other columns pass through, unless an output column of the same name overwrites them.
- A word is a run of characters other than the space and U+0009 to U+000D.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

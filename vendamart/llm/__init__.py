"""Operators that turn a raw corpus into training data for language models.

They take a DataFrame of documents with the columns `doc_id` and `text`, or of conversations with
`conv_id`, `turn`, `role` and `text`. Document operators follow these conventions:

- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
  Texts are never truncated.
- Reports have one row per input row, including duplicates and rows with a null id. Empty input
  produces an empty result with the same output schema.
- Extra input columns never affect results, regardless of their names. Reports drop them; functions
  that return documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, it returns one row per input row and handles edge cases as follows:

* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated,
  regardless of length.
* Rows with the same id and text get the same result. Rows that share only an id are separate
  documents, ordered by a hash of their text. Null ids sort last.
* Other columns pass through. A result column overwrites an input column of the same name.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

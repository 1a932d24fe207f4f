"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Every row is a document. IDs may be null or duplicated; they are only passed through.
- Empty input produces an empty result with the usual schema.
- Reports ignore all other columns. Filters pass them through unchanged, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
